import numpy as np
import pytest

from foldwright.plans import scores as jobs
from tests.support import read_csv_folder, to_pandas, read_stored_table


def test_calibration_minimises_log_loss(spark, odd_source, tmp_path):
    calibrators = to_pandas(
        jobs.score_calibration(spark, odd_source, str(tmp_path))
    ).set_index(["task", "model", "epoch"])
    predictions = read_stored_table(odd_source, "prediction_log").drop_duplicates(
        ["case_id", "model", "epoch"]
    )
    predictions = predictions[
        (predictions.split == "valid")
        & (predictions.scores.str.len() == 2)
        & predictions.truth.isin([0, 1])
    ]
    assert len(read_stored_table(tmp_path, "calibrated_scores")) == len(predictions)
    for (task, model, epoch), group in predictions.groupby(["task", "model", "epoch"]):
        fit = calibrators.loc[task, model, epoch]
        probabilities = group.scores.str[1].clip(1e-7, 1 - 1e-7)
        assert (fit.positives, fit.negatives) == (
            group.truth.sum(),
            (1 - group.truth).sum(),
        )
        if model == "constant":
            assert fit[["slope", "intercept", "loss"]].isna().all()
            continue
        logits = np.log(probabilities / (1 - probabilities))
        targets = np.where(
            group.truth,
            (fit.positives + 1) / (fit.positives + 2),
            1 / (fit.negatives + 2),
        )
        calibrated = 1 / (1 + np.exp(-fit.slope * logits - fit.intercept))
        np.testing.assert_allclose(
            [(calibrated - targets).mean(), ((calibrated - targets) * logits).mean()],
            0,
            atol=1e-9,
        )
        assert fit.loss == pytest.approx(
            -(
                targets * np.log(calibrated) + (1 - targets) * np.log1p(-calibrated)
            ).mean()
        )


def test_export_partitions_by_model_and_overwrites_on_rerun(
    spark, sample_source, odd_source, tmp_path
):
    for source in (sample_source, odd_source):
        exported = to_pandas(jobs.prediction_file_export(spark, source, str(tmp_path)))
    partition_dirs = list(tmp_path.glob("predictions/task=*/model=*"))
    assert len(partition_dirs) == 5 and sum(
        len(read_csv_folder(path)) for path in partition_dirs
    ) == len(exported)
    assert list(read_csv_folder(partition_dirs[0]).columns) == ["id", "target"]
