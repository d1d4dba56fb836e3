"""Exception type for invalid job inputs."""


class InputError(ValueError):
    """Raised when an input or setting is missing or invalid. The message identifies it and gives the reason."""
