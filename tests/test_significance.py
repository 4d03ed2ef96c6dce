import numpy as np
import pytest

from holdfast.operators.significance import pairwise_auc_differences
from holdfast.runtime import create_small_df


def test_auc_differences_match_brute_force_without_checkpointing_or_broadcasting_pairs(
    spark, sliced, monkeypatch, capsys
):
    rng, n_samples = np.random.default_rng(0), 300
    labels = rng.integers(0, 2, n_samples)
    raw_scores = (labels + 3 * rng.random(n_samples)) / 4
    scores_by_model = {
        "coarse": raw_scores.round(1),
        "fine": raw_scores,
        "flat": np.full(n_samples, 0.5),
        "zeros": 0.0 * (raw_scores - 0.5),
    }
    rows = [
        (f"c{n}", int(labels[n]), model, scores[n])
        for model, scores in scores_by_model.items()
        for n in range(n_samples)
    ]
    scores_df = create_small_df(
        spark, rows, "customer_id string, label int, model string, score double"
    )
    checkpointed_dfs = []
    original_checkpoint = type(scores_df).checkpoint
    monkeypatch.setattr(
        type(scores_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )

    differences_df = pairwise_auc_differences(scores_df)
    results = differences_df.collect()
    assert len(results) == 6
    for row in results:
        score_pair = scores_by_model[row.model_a], scores_by_model[row.model_b]
        a, b = (
            (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
            for scores in score_pair
        )
        variance = sum(
            diffs.var(ddof=1) / len(diffs)
            for diffs in ((a - b).mean(axis=0), (a - b).mean(axis=1))
        )
        assert (row.auc_a, row.auc_b, row.std_error) == pytest.approx(
            (a.mean(), b.mean(), variance**0.5)
        )
    assert max(df.count() for df in checkpointed_dfs) <= n_samples
    differences_df.explain()
    assert "BuildLeft" not in capsys.readouterr().out
