"""End-to-end pipeline that scores pages, monitors the scores and updates the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from threadwarden.jobs.scoring import Scorer
from threadwarden.sources.topics import FolderTopic, Topic
from threadwarden.streaming.dashboard import Dashboard
from threadwarden.streaming.monitor import Monitor
from threadwarden.streaming.running import Progress, await_all
from threadwarden.streaming.scoring import PageScoring


class ModerationPipeline:
    """Scoring, monitoring and dashboard stages connected by two JSON message topics.

    Quarantined records, dashboard tables and any default topics are stored under ``output_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        scorer: Scorer,
        output_dir: str,
        scored: Topic | None = None,
        mixed: Topic | None = None,
    ):
        self._scored = scored or FolderTopic(f"{output_dir}/scored")
        self._mixed = mixed or FolderTopic(f"{output_dir}/mixed")
        self._scoring = PageScoring(scorer, self._scored, f"{output_dir}/quarantine")
        self.dashboard = Dashboard(spark, f"{output_dir}/dashboard", by_name=True)

    def start(self, pages: DataFrame, progress: Progress) -> list[StreamingQuery]:
        """Start all stages. In drain mode, each waits for its upstream stage to finish."""
        spark = pages.sparkSession
        stages = {
            "scoring": (self._scoring, pages),
            "monitor": (
                Monitor(self._mixed),
                self._scored.read_stream(spark, from_start=True),
            ),
            "dashboard": (
                self.dashboard,
                self._mixed.read_stream(spark, from_start=True),
            ),
        }
        queries = []
        for name, (stage, source) in stages.items():
            if progress.drain:
                await_all(queries)
            queries += stage.start(source, progress.of(name))
        return queries

    def summary(self) -> DataFrame:
        """Return each sentiment's monitor count, share and feed author count, plus the total."""
        author_counts = (
            self.dashboard.feed.read()
            .groupBy("sentiment")
            .agg(count_distinct("user_name").alias("n_authors"))
        )
        return (
            self.dashboard.summary()
            .join(author_counts, "sentiment", "left")
            .select(
                "sentiment",
                col("latest_count").alias("n"),
                zeroifnull("n_authors").alias("n_authors"),
                "total_comments",
                "count_share",
            )
        )
