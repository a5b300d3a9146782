"""Save holdout evaluation metrics alongside a model."""

import logging

from pyspark.sql import DataFrame

from tickloom.sinks.files import write_document

logger = logging.getLogger(__name__)


def save_evaluation(evaluation: DataFrame, root: str) -> None:
    """Save a one-row evaluation as JSON under ``root/evaluation``, and log it."""
    saved = write_document(evaluation, f"{root}/evaluation")
    logger.info("Evaluation of the model in %s: %s", root, saved.first().asDict())
