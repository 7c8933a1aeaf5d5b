"""Exceptions raised for expected job failures."""


class ThreadlensError(Exception):
    """Base class for errors that a user can fix by changing inputs or settings."""


class MissingInputError(ThreadlensError):
    """A table, file or declared column that a job needs is absent or only partly written."""


class OutputConflictError(ThreadlensError):
    """An output folder contains files that were not written by a previous run."""


class NoSharedFolderError(ThreadlensError):
    """The session runs on a cluster, but no folder accessible to all executors is configured."""


class CheckpointMismatchError(ThreadlensError):
    """A stream's checkpoint does not match its result table."""


class EmptyVocabularyError(ThreadlensError):
    """No term occurs in enough documents to build a vocabulary."""


class NoTrainingDataError(ThreadlensError):
    """No training examples are available to fit a model."""


class ScorerError(ThreadlensError):
    """The user-supplied sentiment scorer could not be loaded or failed to score a text."""
