"""Human judgements joined to the scored messages they judge while both still stream in.

A pair is written as soon as its second half arrives, whichever side that is.
Both streams carry a watermark, and a judgement comes at most ``JUDGED_WITHIN``
after its message, so Spark drops stored rows that can find no partner any
more.  Pairs are kept in a table by judgement, where copies of a message or a
judgement, and a micro-batch repeated after a failure, add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.operators.annotations import RECORD_ID, normalise_label
from murmur.operators.trends import utc_day
from murmur.session import saved
from murmur.sources.keyed_table import merge_into

JUDGED_WITHIN = "7 days"
# Messages may be three days late within their topic partition, and partitions may be read a day apart.
MESSAGES_LATE = "4 days"
JUDGEMENTS_LATE = "1 hour"
COLUMNS = ["annotation_id", *RECORD_ID, "annotator", "annotated_at", "human_label", "PolarityScore"]


def judged_messages(scored: DataFrame, annotations: DataFrame) -> DataFrame:
    """Each judgement with the label of its message, for streams and tables alike.

    ``scored`` has the record identity, ``Time`` and ``PolarityScore``.  A
    judgement belongs to a message if it was made from ``Time`` on and at most
    ``JUDGED_WITHIN`` later.
    """
    messages = scored.select(*RECORD_ID, "Time", "PolarityScore").withWatermark("Time", MESSAGES_LATE).alias("m")
    judgements = annotations.select(
        "annotation_id", *RECORD_ID, "annotator", "annotated_at", normalise_label(F.col("label")).alias("human_label"),
    ).withWatermark("annotated_at", JUDGEMENTS_LATE).alias("j")
    same = [F.col(f"m.{c}") == F.col(f"j.{c}") for c in RECORD_ID]
    in_time = F.expr(f"j.annotated_at >= m.Time AND j.annotated_at <= m.Time + INTERVAL {JUDGED_WITHIN}")
    return judgements.join(messages, [*same, in_time]).select("j.*", "m.PolarityScore").select(*COLUMNS)


def start_judged_messages(scored: DataFrame, annotations: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the table at ``path`` up to date with the pairs of two streams."""
    spark = scored.sparkSession

    def store(batch: DataFrame, _: int) -> None:
        # Written first, since a merge reads its rows more than once and the join must not run again.
        merge_into(spark, path, saved(batch, "judged-messages"), keys=["annotation_id"], partitions={"day": utc_day("annotated_at")})

    writer = judged_messages(scored, annotations).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
