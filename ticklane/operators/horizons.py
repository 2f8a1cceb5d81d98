"""Time-based returns, using the prices a fixed horizon before and after each tick."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.functions import times
from ticklane.functions.numbers import log_return
from ticklane.functions.times import FIVE_MINUTES
from ticklane.operators import ticks
from ticklane.operators.series import Series

_AS_PAST, _ITSELF, _AS_FUTURE = 0, 1, 2


def compute_horizon_returns(
    ticks_df: DataFrame,
    horizon: timedelta = FIVE_MINUTES,
    tolerance: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Compute log returns from the nearest closes at least ``horizon`` before and after each tick.

    A close matches if it is at most ``tolerance`` beyond the horizon. This emulates two as-of joins
    with window functions: each tick is exploded into three rows on one timeline, as the original,
    a past candidate shifted forward by ``horizon`` and a future candidate shifted back by
    ``horizon``. Each original is then matched to the nearest candidate of each type, which takes a
    single sort regardless of tick density.
    """
    horizon_us = times.to_micros(horizon)
    tolerance_us = times.to_micros(tolerance)
    timeline_df = (
        ticks.filter_has_event_time(ticks_df)
        .selectExpr("*", f"explode(array({_AS_PAST}, {_ITSELF}, {_AS_FUTURE})) AS role")
        .selectExpr(
            "symbol",
            f"unix_micros(ts) + ({_ITSELF} - role) * {horizon_us}L AS at",
            "role",
            "close_24h",
        )
    )
    series = Series(timeline_df, ["symbol"], ["at", "role", "close_24h"])
    past_candidate = f"if(role = {_AS_PAST}, struct(at, close_24h), NULL)"
    future_candidate = f"if(role = {_AS_FUTURE}, struct(at, close_24h), NULL)"
    nearest_matches = {
        "past": series.so_far(F.expr(past_candidate), F.max),
        "future": F.expr(f"lead({future_candidate}) IGNORE NULLS").over(series.window),
    }
    annotated_df = series.with_carries(
        series.annotate(nearest_matches).filter(f"role = {_ITSELF}"),
        earlier={"far_past": (F.expr(past_candidate), F.max)},
        later={"far_future": (F.expr(future_candidate), F.min)},
    )
    matched_df = annotated_df.withColumns(
        {
            "past": F.coalesce("past", "far_past"),
            "future": F.coalesce("future", "far_future"),
        }
    ).selectExpr(
        "symbol",
        "timestamp_micros(at) AS ts",
        "close_24h",
        f"if(past.at >= at - {tolerance_us}, past.close_24h, NULL) AS past_close",
        f"if(future.at <= at + {tolerance_us}, future.close_24h, NULL) AS future_close",
    )
    return matched_df.withColumns(
        {
            "ret_5m_back": log_return("past_close", "close_24h"),
            "ret_5m_future": log_return("close_24h", "future_close"),
        }
    )
