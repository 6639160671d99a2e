"""Tests for model accuracy on holdout data, data leakage and scoring with saved models."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgerferry.models import (
    jobs,
    load_duration,
    quote_win,
    segments,
    ticket_resolution,
)
from ledgerferry.models.fitting import load_model
from ledgerferry.runtime import literal_frame
from ledgerferry.sources.erp import Erp
from ledgerferry.sources.store import open_store
from tests.helpers import (
    assert_rows_equal,
    read_booked_sales,
    make_df,
    group_rows,
    read_table,
    collect_rows,
    run_sql,
    write_table,
)

CUTOFF = datetime(2025, 1, 1)


def collect_scores(df, key_col: str, score_col: str) -> dict:
    return {row[key_col]: row[score_col] for row in collect_rows(df)}


def test_quote_model_ranks_holdout_without_label_leakage(
    spark, sample_dir, tmp_path, target
):
    result_df = jobs.quote_win_model(spark, sample_dir, target)
    probabilities = collect_scores(result_df, "propal_id", "win_probability")
    quotes = read_table(sample_dir, "llx_propal")
    holdout = [quote for quote in quotes if quote["datep"] and quote["datep"] >= CUTOFF]
    assert probabilities.keys() == {quote["rowid"] for quote in holdout}
    won_scores = [
        probabilities[quote["rowid"]]
        for quote in holdout
        if quote["fk_statut"] in (2, 4)
    ]
    lost_scores = [
        probabilities[quote["rowid"]] for quote in holdout if quote["fk_statut"] == 3
    ]
    assert np.greater.outer(won_scores, lost_scores).mean() >= 0.7

    for quote in holdout:
        quote["fk_statut"] = 3
    write_table(tmp_path, "llx_propal", quotes[::-1])
    write_table(tmp_path, "llx_societe", read_table(sample_dir, "llx_societe"))
    refitted_df = jobs.quote_win_model(spark, str(tmp_path))
    assert collect_scores(refitted_df, "propal_id", "win_probability") == pytest.approx(
        probabilities, abs=1e-9
    )

    erp = Erp(spark, sample_dir)
    saved_model = load_model(spark, target, "quote_win_model")
    rescored_df = quote_win.score(
        saved_model, erp.quotes.filter("year(datep) >= 2025"), erp.third_parties
    )
    assert collect_scores(rescored_df, "propal_id", "win_probability") == pytest.approx(
        probabilities
    )


def test_ticket_model_beats_median_baseline_on_holdout(spark, sample_dir, target):
    result_df = jobs.ticket_resolution_model(spark, sample_dir, target)
    tickets = run_sql(
        sample_dir,
        """SELECT rowid, datec, date_close,
            CASE WHEN fk_statut IN (8, 9) AND year(datec) >= 2020 AND date_close >= datec
                THEN epoch(date_close - datec) / 3600 END AS hours
        FROM llx_ticket QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY read_at DESC) = 1""",
    )
    holdout_hours = {
        t["rowid"]: t["hours"] for t in tickets if t["datec"] and t["datec"] >= CUTOFF
    }
    assert_rows_equal(
        result_df.select("ticket_id", "actual_hours"), holdout_hours.items()
    )

    predictions = collect_scores(result_df, "ticket_id", "predicted_hours")
    train_hours = [
        t["hours"]
        for t in tickets
        if t["hours"] is not None and t["date_close"] < CUTOFF
    ]
    y_true, y_pred = np.log1p(
        [(h, predictions[key]) for key, h in holdout_hours.items() if h is not None]
    ).T
    assert (
        abs(y_true - y_pred).mean()
        <= 0.8 * abs(y_true - np.log1p(np.median(train_hours))).mean()
    )

    unresolved_df = Erp(spark, sample_dir).tickets.filter("year(datec) >= 2025")
    unresolved_df = unresolved_df.withColumns(
        {"fk_statut": lit(0), "date_close": col("datec")}
    )
    saved_model = load_model(spark, target, "ticket_resolution_model")
    rescored_df = ticket_resolution.score(saved_model, unresolved_df)
    assert collect_scores(rescored_df, "ticket_id", "predicted_hours") == pytest.approx(
        predictions
    )


@pytest.mark.parametrize(
    "cutoff", [CUTOFF.date(), date(1000, 1, 1)], ids=["odd rows", "no past"]
)
def test_predictions_are_valid_for_edge_cases(
    spark, awkward_dir, cluster_settings, cutoff
):
    quotes = collect_rows(jobs.quote_win_model(spark, awkward_dir, cutoff=cutoff))
    assert quotes and all(0 <= row["win_probability"] <= 1 for row in quotes)
    tickets = collect_rows(
        jobs.ticket_resolution_model(spark, awkward_dir, cutoff=cutoff)
    )
    assert tickets and all(0 <= row["predicted_hours"] < np.inf for row in tickets)


def least_squares_fit(loads: list) -> np.ndarray:
    samples = np.array(loads, dtype=float)
    design_matrix = np.column_stack([np.ones(len(loads)), samples[:, :2]])
    return design_matrix @ np.linalg.lstsq(design_matrix, samples[:, 2])[0]


def test_load_duration_predictions_match_least_squares_fit(spark, data_dir, target):
    result_df = jobs.load_duration_model(spark, data_dir, target)
    loads = run_sql(
        data_dir,
        """WITH split AS (
            SELECT DISTINCT *, regexp_extract_all(line, '[^[:space:]]+') AS f,
                starts_with(f[1], db_name || '.') AND f[1] <> db_name || '.'
                AND regexp_full_match(f[2] || ' ' || f[3] || ' ' || f[4] || ' ', '([0-9]{1,15} )+')
                AS is_summary
            FROM load_log
        )
        SELECT load_id, count(*) FILTER (is_summary) AS n_tables,
            sum(try_cast(f[4] AS BIGINT)) FILTER (is_summary) AS n_rows,
            epoch(max(logged_at) - min(logged_at)) AS seconds
        FROM split GROUP BY ALL HAVING n_tables > 0 AND max(abs(exit_code)) = 0""",
    )
    assert loads
    assert_rows_equal(result_df, loads)
    rows = result_df.drop("load_id").collect()
    assert [row.predicted_seconds for row in rows] == pytest.approx(
        least_squares_fit(rows)
    )
    coefficients = (
        open_store(spark, target, "load_duration_model").current().notes["coefficients"]
    )
    assert coefficients.keys() == {"intercept", "n_tables", "n_rows"}


@pytest.mark.parametrize(
    "loads",
    [
        [(3, 10, 5.0)],
        [(3, 10, 5.0), (7, 999, 8.0)],
        [(3, 10, 5.0), (3, 20, 8.0), (3, 70, 9.0)],
        [(1, 1000, 5.0), (2, 2000, 8.0), (7, 7000, 9.0), (7, 7000, 12.0)],
    ],
    ids=["one load", "two loads", "constant tables", "collinear"],
)
def test_load_duration_model_handles_rank_deficient_data(spark, loads):
    loads_df = literal_frame(
        spark, loads, "n_tables bigint, n_rows bigint, seconds double"
    )
    predictions_df = loads_df.select(
        load_duration.predicted_seconds(load_duration.fit(loads_df))
    )
    assert [row[0] for row in predictions_df.collect()] == pytest.approx(
        least_squares_fit(loads)
    )


def test_client_segments_form_compact_clusters(spark, data_dir):
    result_df = jobs.client_segments(spark, data_dir)
    lines = [
        s
        for s in read_booked_sales(data_dir)
        if s["annee"] <= 2025 and s["fk_soc"] is not None
    ]
    expected = [
        (
            client_id,
            (
                date(2025, 12, 31) - max(line["datef"] for line in client_lines).date()
            ).days,
            len({line["fk_facture"] for line in client_lines}),
            sum(line["total_ht"] or 0 for line in client_lines),
        )
        for (client_id,), client_lines in group_rows(lines, "fk_soc").items()
    ]
    assert_rows_equal(result_df.drop("segment"), expected)

    samples = np.array(
        result_df.select(*segments.RFM_COLUMNS, "segment").collect(), dtype=float
    )
    features, labels = np.log1p(samples[:, :3].clip(0)), samples[:, 3].astype(int) - 1
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest_cluster = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_cluster == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [
        ([7], [1]),
        ([-3, 0], [1, 1]),
        ([1, 900, 1], [2, 1, 2]),
        ([1, 50, 900], [3, 2, 1]),
    ],
)
def test_small_inputs_get_one_segment_per_distinct_feature_vector(
    spark, revenues, expected
):
    schema = "client_id bigint, recency_days int, n_invoices bigint, revenue double"
    rfm_df = literal_frame(
        spark, [(n, 5, 2, amount) for n, amount in enumerate(revenues)], schema
    )
    assert_rows_equal(
        segments.segment(rfm_df).select("client_id", "segment"), enumerate(expected)
    )


@pytest.mark.parametrize("amounts", [(10, 10), (10, 5000)], ids=["alike", "separable"])
def test_two_labeled_quotes_produce_regularized_scores(spark, amounts):
    rows = [
        {"rowid": status, "fk_statut": status, "total_ht": Decimal(amount)}
        for status, amount in zip((2, 3), amounts, strict=True)
    ]
    quotes_df = make_df(spark, "llx_propal", rows)
    clients_df = make_df(spark, "llx_societe", [])
    scored_df = quote_win.score(
        quote_win.fit(quotes_df, clients_df), quotes_df, clients_df
    )
    probabilities = collect_scores(scored_df, "propal_id", "win_probability")
    won_score = probabilities[2]
    lost_score = probabilities[3]
    half_range = np.ptp(np.log1p(amounts)) / 2
    assert won_score + lost_score == pytest.approx(1)
    # At the optimum, the log-likelihood gradient of the two quotes cancels the log-prior gradient.
    prior_term = quote_win.PRIOR_STRENGTH * won_score * np.log(won_score / lost_score)
    assert prior_term == pytest.approx(2 * half_range**2, abs=1e-4)
