"""Exceptions raised by jobs for expected failures."""


class CardRiskError(Exception):
    """Base class that lets callers distinguish expected failures from crashes."""


class MissingInputError(CardRiskError):
    """A required file, table, column or store does not exist."""


class InputRejectedError(CardRiskError):
    """The input was read but failed validation. Nothing was changed."""


class StoreConflictError(CardRiskError):
    """A concurrent writer committed first. Nothing was changed, and the job can be retried."""
