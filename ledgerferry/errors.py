"""Exceptions raised when a job cannot continue."""


class LedgerferryError(Exception):
    """Base class of every error raised by this library."""


class MissingTableError(LedgerferryError):
    """A required table is missing from the job's source or store."""


class VersionError(LedgerferryError):
    """A version is unknown or no longer available, or a concurrent writer committed first."""


class BackupError(LedgerferryError):
    """A backup is missing, is too small or does not match its recorded metadata."""


class MigrationError(LedgerferryError):
    """A migration step cannot run, or its result is unusable."""
