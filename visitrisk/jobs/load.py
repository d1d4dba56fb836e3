"""Copy the clinical tables into a typed study store."""

from functools import partial

from visitrisk.jobs.schema_check import require_columns
from visitrisk.session import run_concurrently
from visitrisk.sources.runs import new_run
from visitrisk.sources.schemas import CLINICAL_SCHEMAS
from visitrisk.sources.scratch import write_table
from visitrisk.sources.tables import FolderSource, TableSource


def load_store(source: TableSource, output_dir: str) -> FolderSource:
    """Run a full load of the seven clinical tables into ``output_dir``, replacing any previous load.

    Nothing is written unless the source has all declared columns. The returned store can be used as a source.
    """
    require_columns(source, CLINICAL_SCHEMAS)
    with new_run(source.spark, output_dir) as run_dir:
        store = FolderSource(source.spark, run_dir)
        copy_tasks = [
            partial(write_table, source.read(table), store.path(table))
            for table in CLINICAL_SCHEMAS
        ]
        run_concurrently(source.spark, *copy_tasks)
    return store
