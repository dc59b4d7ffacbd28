"""Running several jobs as one report."""

import threading
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from trailmill.plans.frames import Result, run_concurrently, union_all
from trailmill.sources.tables import write_result

Query = Callable[[SparkSession, str], DataFrame]


def write_query_results(
    spark: SparkSession, location: str, output: str, questions: Sequence[Query]
) -> DataFrame:
    """Write each question's answer under the name of its function, and return `answer, n_rows, n_users`.

    A failure does not stop the other answers. It is raised at the end, naming the answers that are missing.
    """

    def answer(question: Query) -> DataFrame | Exception:
        try:
            return _summarize_result(
                question.__name__,
                write_result(question(spark, location), output, question.__name__),
            )
        except Exception as error:
            return error

    outcomes = run_concurrently(
        spark, (partial(answer, question) for question in questions)
    )
    failures = {
        question.__name__: outcome
        for question, outcome in zip(questions, outcomes)
        if isinstance(outcome, Exception)
    }
    if failures:
        raise ExceptionGroup(
            f"These answers failed: {', '.join(failures)}", list(failures.values())
        )
    return union_all(outcomes)


def compute_once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """A step that several answers need. The first to ask computes it, while the others wait for it."""
    lock = threading.Lock()
    remembered = cache(compute)

    def result() -> Result:
        with lock:
            return remembered()

    return result


def _summarize_result(name: str, answer: DataFrame) -> DataFrame:
    counts = {
        "n_users": "max(n_users)",
        "user_id": "count(DISTINCT user_id)",
        "top_user": "count(DISTINCT top_user)",
    }
    n_users = next(
        (counts[column] for column in answer.columns if column in counts),
        "CAST(NULL AS BIGINT)",
    )
    return answer.selectExpr(
        f"'{name}' AS answer", "count(*) AS n_rows", f"{n_users} AS n_users"
    )
