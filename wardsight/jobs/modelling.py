"""Jobs that train a model, score the full dataset and save evaluation metrics.

Models are reloaded from storage before scoring, so the evaluated model is the one that downstream readers load.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wardsight.models import prediction, segments
from wardsight.session import WIDE_ROW_SETTINGS, temporary_settings
from wardsight.sources.tables import bounded_tasks, replace_folder
from wardsight.sources.workspace import staged


@contextmanager
def _stage_model_inputs(encounters: DataFrame, raw: DataFrame) -> Iterator[DataFrame]:
    """Stage the enriched encounters so that the join runs once for all training and scoring passes."""
    with bounded_tasks(encounters), staged(
        prediction.build_model_inputs(encounters, raw)
    ) as inputs:
        with temporary_settings(inputs.sparkSession, WIDE_ROW_SETTINGS):
            yield inputs


def run_risk_job(
    encounters: DataFrame, raw: DataFrame, output_folder: str
) -> DataFrame:
    """Overwrite the readmission ``model``, ``scores`` and holdout ``quality`` metrics; return the scores."""
    with _stage_model_inputs(encounters, raw) as inputs:
        saved_model = replace_folder(
            prediction.train_risk_model(inputs), f"{output_folder}/model"
        )
        scores = replace_folder(
            prediction.predict_risk(saved_model, inputs), f"{output_folder}/scores"
        )
    replace_folder(prediction.evaluate_risk_model(scores), f"{output_folder}/quality")
    return scores


def run_stay_job(
    encounters: DataFrame, raw: DataFrame, output_folder: str
) -> DataFrame:
    """Overwrite the length-of-stay ``model``, ``predictions`` and holdout ``quality``; return the predictions."""
    with _stage_model_inputs(encounters, raw) as inputs:
        saved_model = replace_folder(
            prediction.train_stay_model(inputs), f"{output_folder}/model"
        )
        predictions = replace_folder(
            prediction.predict_stay(saved_model, inputs), f"{output_folder}/predictions"
        )
    replace_folder(
        prediction.evaluate_stay_model(predictions), f"{output_folder}/quality"
    )
    return predictions


def run_segmentation_job(encounters: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite the segmented ``patients`` and the ``segments`` summary; return the patients."""
    with bounded_tasks(encounters), staged(
        segments.build_patient_profiles(encounters)
    ) as profiles:
        patients = replace_folder(
            segments.with_segment(profiles), f"{output_folder}/patients"
        )
    replace_folder(segments.summarise_segments(patients), f"{output_folder}/segments")
    return patients
