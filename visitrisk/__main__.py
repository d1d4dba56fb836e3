import sys

from visitrisk.cli import main

sys.exit(main())
