"""The model queries end to end, with full-size forests: exact columns against SQL, predictions by their properties."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from fareloom.plans import forecasts, forecasts_sql, streams
from fareloom.plans.catalog import named_queries
from fareloom.schema import FARE_CLASSES, HORIZONS
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def checked(spark, medium):
    """A query's result in pandas, once the columns that the given SQL states have been found equal."""
    queries = [
        query
        for query in named_queries().values()
        if query.__module__ == forecasts.__name__
    ]
    queries.remove(forecasts.request_feature_drift)
    with ThreadPoolExecutor(3) as pool:
        results = {
            query: pool.submit(lambda run=query: run(spark, medium.folder).toArrow())
            for query in (*queries, streams.stream_score_deal_requests)
        }

    def check(query, sql=None):
        result = results[query].result()
        if sql:
            expected = run_sql(sql, medium.folder)
            assert_same_rows(result.select(expected.column_names), expected)
        return result.to_pandas().rename(columns={"pct_change": "label"})

    return check


def assert_verdicts_follow_prices(rows):
    good = rows.price.astype(float) < rows.optimal_price
    assert (
        rows.verdict == np.where(good, "Good Deal", "Not a Good Deal")
    ).all() and 0 < good.mean() < 1


def test_every_class_beats_its_mean_on_held_out_rows(checked):
    rows = checked(forecasts.train_fare_models, forecasts_sql.TRAINING_LABELS)
    assert set(rows.fare_class) == set(FARE_CLASSES)
    for _, own in rows.groupby("fare_class"):
        train = own[own.data_split == "train"]
        test = own[own.data_split == "test"]
        assert len(train) / len(own) == pytest.approx(0.8, abs=0.03)
        assert (test.label - test.predicted_change).abs().mean() < 0.9 * (
            test.label - train.label.mean()
        ).abs().mean()
        assert own.predicted_change.between(own.label.min(), own.label.max()).all()


def test_models_of_the_fact_beat_its_mean_on_held_out_rows(checked):
    for _, own in checked(
        forecasts.train_from_flight_fact, forecasts_sql.FACT_LABELS
    ).groupby("fare_class"):
        train = own[own.data_split == "train"]
        test = own[own.data_split == "test"]
        assert len(train) / len(own) == pytest.approx(0.8, abs=0.03)
        assert (test.label - test.predicted_change).abs().mean() < 0.95 * (
            test.label - train.label.mean()
        ).abs().mean()


def test_the_nearest_policy_takes_the_curves_point_at_the_tickets_own_lead_time(
    checked,
):
    verdicts = checked(
        forecasts.score_deal_requests_nearest, forecasts_sql.REQUEST_REASONS
    )
    assert verdicts[verdicts.reason.notna()].iloc[:, 3:].isna().all(axis=None)
    leads = checked(forecasts.predict_with_saved_models)[
        ["request_id", "days_until_departure"]
    ]
    scored = (
        verdicts[verdicts.reason.isna()]
        .merge(leads)
        .merge(checked(forecasts.forecast_price_curves))
    )
    assert (
        len(scored) == verdicts.reason.isna().sum()
        and (scored.optimal_price == scored.predicted_price).all()
    )
    nearest = [
        min(HORIZONS, key=lambda days: abs(days - lead))
        for lead in scored.days_until_departure
    ]
    assert list(scored.horizon_days) == nearest
    assert_verdicts_follow_prices(scored)


def test_the_whole_system_judges_exactly_the_tickets_with_a_history(checked):
    rows = checked(
        forecasts.watchlist_to_verdicts_run,
        "SELECT DISTINCT request_id, price FROM deal_requests",
    )
    scored = rows[rows.reason.isna()]
    assert (scored.history_rows > 0).all() and (
        rows[rows.reason == "no_history"].history_rows == 0
    ).all()
    assert (scored.optimal_price / scored.base_price).between(0.5, 1.5).all()
    assert_verdicts_follow_prices(scored)


def test_stored_models_predict_what_fitted_ones_do(checked):
    rows = checked(forecasts.predict_with_saved_models, forecasts_sql.REQUEST_FEATURES)
    assert rows.predicted_change.equals(rows.reloaded_change)
    assert rows.predicted_change.notna().equals(rows.fare_class.isin(FARE_CLASSES))
    assert (
        rows.groupby(list(rows.columns[1:6]), dropna=False)
        .predicted_change.nunique()
        .max()
        == 1
    )


def test_curves_follow_the_formula_and_verdicts_take_their_lowest_point(checked):
    curves = checked(forecasts.forecast_price_curves, forecasts_sql.FORECAST_WINDOWS)
    increase = (curves.predicted_change + 0.1 * curves.holiday_flag).clip(-0.5, 0.5)
    assert np.allclose(curves.forecasted_increase, increase)
    assert np.allclose(curves.predicted_price, curves.base_price * (1 + increase))

    verdicts = checked(
        forecasts.score_deal_requests, forecasts_sql.REQUEST_REASONS
    ).set_index("request_id")
    assert (
        verdicts[verdicts.reason.notna()][["optimal_price", "best_horizon", "verdict"]]
        .isna()
        .all(axis=None)
    )
    scored = verdicts[verdicts.reason.isna()]
    lowest = (
        curves.sort_values(["predicted_price", "horizon_days"])
        .groupby("request_id")
        .first()
        .loc[scored.index]
    )
    assert (scored.optimal_price == lowest.predicted_price).all() and (
        scored.best_horizon == lowest.horizon_days
    ).all()
    assert_verdicts_follow_prices(scored)


def test_the_stream_gives_the_verdicts_of_the_batch(checked):
    batch, stream = (
        checked(query).set_index("request_id").sort_index()
        for query in (forecasts.score_deal_requests, streams.stream_score_deal_requests)
    )
    assert stream.equals(batch.assign(scored=batch.reason.isna())[stream.columns])


def test_lead_time_is_the_most_important_feature(checked):
    for _, own in (
        checked(forecasts.fare_feature_importance)
        .sort_values("importance_rank")
        .groupby("fare_class")
    ):
        assert (
            list(own.importance_rank) == [1, 2, 3, 4]
            and own.importance.is_monotonic_decreasing
        )
        assert (
            own.importance.sum() == pytest.approx(1)
            and own.feature.iloc[0] == "days_until_departure"
        )
        assert set(own.feature[1:]) == {"month", "day_of_week", "holiday_flag"}


def test_models_of_earlier_years_beat_a_constant(checked):
    errors = checked(forecasts.backtest_fare_models, forecasts_sql.BASELINE_ERRORS)
    assert (errors.mae <= errors.rmse).all() and (
        errors.mae < 0.95 * errors.baseline_mae
    ).all()


def test_each_class_gets_the_depth_with_the_lowest_error(checked):
    errors = checked(forecasts.tune_fare_models, forecasts_sql.VALIDATION_BASELINES)
    best = (
        errors.sort_values(["validation_mae", "max_depth"])
        .groupby("fare_class")
        .head(1)
    )
    assert set(best.index) == set(errors.index[errors.is_best])
    assert (best.validation_mae < 0.95 * best.baseline_mae).all()


def test_past_verdicts_are_checked_against_later_prices(checked):
    rows = checked(forecasts.backtest_deal_verdicts, forecasts_sql.LATER_PRICES)
    assert_verdicts_follow_prices(rows)
    assert rows.verdict_right.isna().equals(rows.later_price.isna())
    known = rows.dropna()
    assert (
        known.verdict_right
        == ((known.verdict == "Good Deal") == (known.later_price >= known.price))
    ).all()


def test_route_clusters_are_tight_and_settled(checked):
    routes = checked(
        forecasts.route_booking_curve_clusters, forecasts_sql.ROUTE_PROFILES
    )
    points = routes.filter(like="change_").to_numpy()
    own = routes.cluster_id.to_numpy()
    assert set(own) == {0, 1, 2}
    distances = np.stack(
        [
            ((points - points[own == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in range(3)
        ]
    )
    assert (distances.argmin(axis=0) == own).mean() >= 0.99
    assert distances.min(axis=0).sum() < ((points - points.mean(axis=0)) ** 2).sum() / 2
