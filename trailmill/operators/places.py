"""Infer significant places from trip destinations. An arrival is the last in-range point of an activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import is_weekend
from trailmill.operators.maps import CELL_KEYS, CELL_EXPRS
from trailmill.operators.tracks import owners, get_track_endpoints
from trailmill.plans.frames import aggregate
from trailmill.plans.iteration import STEPS_PER_CHECKPOINT, repeat
from trailmill.plans.workspace import stage

# Heuristic: evening and night arrivals indicate home, and weekday morning arrivals indicate work.
ROLE_EXPR = f"""CASE WHEN hour(date_time) >= 17 OR hour(date_time) <= 5 THEN 'home'
                WHEN hour(date_time) <= 11 AND NOT {is_weekend("date_time")} THEN 'work' END"""


def get_arrivals(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return `activity_id, user_id, lat, lon, date_time` for every arrival."""
    return (
        get_track_endpoints(points)
        .join(owners(activities), "activity_id")
        .selectExpr(
            "activity_id",
            "user_id",
            "last_lat AS lat",
            "last_lon AS lon",
            "last_date_time AS date_time",
        )
    )


def infer_home_and_work_cells(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return the most frequent arrival cell per user and role, with its share of those arrivals.

    Ties are broken by lowest `cell_y`, then lowest `cell_x`.
    """
    arrivals = get_arrivals(activities, points).selectExpr(
        "user_id", f"{ROLE_EXPR} AS role", *CELL_EXPRS
    )
    counts = aggregate(
        arrivals.where("role IS NOT NULL"), arrivals.columns, "count(*) AS n"
    )
    top_cells = aggregate(
        counts,
        ["user_id", "role"],
        "min(struct(-n, cell_y, cell_x)) AS best",
        "max(n) AS n_arrivals",
        "max(n) / sum(n) AS share",
    )
    return top_cells.select(
        "user_id", "role", "best.cell_y", "best.cell_x", "n_arrivals", "share"
    )


def score_interesting_places(
    activities: DataFrame, points: DataFrame, iterations: int = 10
) -> DataFrame:
    """Score cells with HITS, treating users as hubs and cells as authorities (Zheng et al., WWW 2009).

    The scores sum to 1. Normalisation scales all scores by the same factor, so it only needs to run every few
    iterations, when the lineage is truncated anyway.
    """
    if iterations < 1:
        raise ValueError("iterations must be positive")
    visits = stage(
        get_arrivals(activities, points).selectExpr("user_id", *CELL_EXPRS).distinct()
    )

    def score_cells(scored_visits: DataFrame) -> DataFrame:
        return aggregate(
            scored_visits,
            CELL_KEYS,
            "count(*) AS n_visitors",
            "sum(experience) AS score",
        )

    def update_scores(cells: DataFrame) -> DataFrame:
        hub_scores = aggregate(
            visits.join(cells, CELL_KEYS), ["user_id"], "sum(score) AS experience"
        )
        return score_cells(visits.join(hub_scores, "user_id"))

    cells = score_cells(visits.selectExpr("*", "1D AS experience"))
    for n_completed in range(1, max(iterations, 2), STEPS_PER_CHECKPOINT):
        cells = stage(
            repeat(
                update_scores,
                cells,
                min(STEPS_PER_CHECKPOINT, iterations - n_completed),
            )
        )
        cells = cells.withColumn(
            "score", F.col("score") / F.lit(cells.selectExpr("sum(score)").first()[0])
        )
    return cells
