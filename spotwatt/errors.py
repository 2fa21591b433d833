"""Exception types raised by spotwatt."""


class SpotwattError(Exception):
    """Base class for all errors that the library raises explicitly."""


class SettingsError(SpotwattError, ValueError):
    """A setting or argument is unknown, out of range or in conflict with another."""


class DataError(SpotwattError):
    """The data violates a constraint that downstream steps depend on."""


class EmptyDataError(DataError):
    """There are no rows left to process."""


class StorageError(SpotwattError):
    """A stored output is missing or invalid."""
