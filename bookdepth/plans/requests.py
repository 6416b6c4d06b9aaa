"""Answer a table of spread requests in one plan.

Each request names a book, an end time and optionally a start time and a
step. It is a snapshot (one row at ``end``) when it has no start, no step or
a zero step, and a series on its own grid otherwise. Requests are typed rows,
never spliced into query text, and a single request is just a one-row table.

Only the requested books are read. Each is built once, tick by tick, whatever
the number of its requests: a request's ticks then look up the quote or the
levels that stood at their time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.functions.timeofday import format_time_label, parse_time_of_day
from bookdepth.operators import book, grid
from bookdepth.operators.grid import GRID_COLUMNS
from bookdepth.plans import quotes
from bookdepth.schema import BOOK, SPREAD_REQUESTS_SCHEMA
from bookdepth.sources.tables import Tables

KEY = ["request_id"]


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with parsed times, a mode and a rejection reason."""
    r = requests.distinct().select(
        "request_id",
        *BOOK,
        "start_time",
        "freq_ms",
        parse_time_of_day("end_time").alias("end_us"),
        parse_time_of_day("start_time").alias("start_us"),
    )
    has_start = F.col("start_time").isNotNull()
    freq = F.col("freq_ms")
    series = has_start & freq.isNotNull() & (freq > 0)
    reason = (
        F.when(F.col("end_us").isNull(), "bad_end_time")
        .when(has_start & F.col("start_us").isNull(), "bad_start_time")
        .when(has_start & (freq < 0), "negative_freq")
        .when(series & (F.col("start_us") > F.col("end_us")), "start_after_end")
    )
    return r.withColumn("reason", reason).withColumn("is_series", series)


def rejections(requests: DataFrame) -> DataFrame:
    return parsed_requests(requests).where(F.col("reason").isNotNull()).select("request_id", "reason")


def accepted(requests: DataFrame) -> DataFrame:
    """Accepted requests with their grid: a series grid, or a one-tick grid
    (``N = 0``) at ``end`` for a snapshot."""
    r = parsed_requests(requests).where(F.col("reason").isNull())
    step = (F.col("freq_ms") * 1000).cast("bigint")
    ser = grid.grid_columns(F.col("start_us"), F.col("end_us"), step)
    is_series = F.col("is_series")
    return r.select(
        *KEY,
        *BOOK,
        "end_us",
        F.when(is_series, ser["g_start"]).otherwise(F.col("end_us")).alias("g_start"),
        F.col("end_us").alias("g_end"),
        F.when(is_series, ser["g_step"]).otherwise(F.lit(1).cast("bigint")).alias("g_step"),
        F.when(is_series, ser["g_n"]).otherwise(F.lit(0).cast("bigint")).alias("g_n"),
    )


def _requested(log: DataFrame, reqs: DataFrame) -> DataFrame:
    """The requested books' records, up to the latest end time asked for each."""
    last = reqs.groupBy(*BOOK).agg(F.max("end_us").alias("last_us"))
    return log.join(last, BOOK).where(parse_time_of_day("order_time") <= F.col("last_us")).drop("last_us")


def spread_report_of(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Quotes for every accepted request at each of its ticks.

    An instant that several requests ask for is looked up once, so it doesn't
    matter how many want the same book.
    """
    reqs = accepted(requests)
    spans = reqs.withColumns({"k": F.lit(0).cast("bigint"), "next_k": F.col("g_n") + 1})
    ticks = grid.each_tick(spans, [*KEY, *BOOK, *GRID_COLUMNS]).select(*KEY, *BOOK, "k", grid.tick_time().alias("tick_us"))
    asked = ticks.select(*BOOK, "tick_us").distinct()
    found = ticks.join(quotes.quotes_at(quotes.best_quotes(_requested(log, reqs)), asked), [*BOOK, "tick_us"])
    return found.select(*KEY, "k", "tick_us", format_time_label("tick_us").alias("time"), "bid", "ask", "spread")


def spread_report(spark: SparkSession, folder: str) -> DataFrame:
    """Answers every spread request: a snapshot or a series of quotes."""
    t = Tables(spark, folder)
    return spread_report_of(t.order_log(), t.spread_requests())


def spread_report_ladders_of(log: DataFrame, requests: DataFrame) -> DataFrame:
    """The ladder of each accepted request's book at its end time.

    The time a level stands unchanged is cut into power-of-two blocks; an end
    time lies in one block of each size, so the two meet in an equality join.
    """
    reqs = accepted(requests)
    levels = quotes.level_spans(_requested(log, reqs)).where(F.col("depth") > 0)
    blocks = levels.select(
        *BOOK, "buysell", "price", F.col("depth").alias("remaining_volume"),
        F.inline(grid.span_blocks(F.col("k"), F.col("next_k"))),
    )
    sizes = F.sequence(F.lit(0), F.lit(quotes.WHOLE_DAY.n.bit_length()))
    ends = reqs.select(*KEY, *BOOK, "end_us", F.explode(sizes).alias("size"))
    ends = ends.select(*KEY, *BOOK, "size", F.expr("shiftright(end_us, size)").alias("block"))
    return book.price_ladder(blocks.join(ends, [*BOOK, "size", "block"]), KEY)


def spread_report_ladders(spark: SparkSession, folder: str) -> DataFrame:
    """The ladder half of every accepted spread request."""
    t = Tables(spark, folder)
    return spread_report_ladders_of(t.order_log(), t.spread_requests())


def spread_request_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Spread requests that cannot be answered, each with the reason."""
    return rejections(Tables(spark, folder).spread_requests())


def answers(log: DataFrame, requests: DataFrame | list[dict]) -> DataFrame:
    """Each request with its quotes and its ladder, or the reason why it was rejected.

    Takes a table of requests, or a list of them as dictionaries, such as
    ``[{"request_id": 1, "security_code": "ABCD", "session_date": day,
    "end_time": "13:00:00"}]``. ``samples`` are in order of time and ``ladder``
    from the highest price down. A rejected request has neither; the ladder of
    an empty book is an empty list.
    """
    if isinstance(requests, list):
        rows = [tuple(r.get(c) for c in SPREAD_REQUESTS_SCHEMA.names) for r in requests]
        requests = log.sparkSession.createDataFrame(rows, SPREAD_REQUESTS_SCHEMA)
    listed = lambda rows, name, columns, up: rows.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct(*columns)), up).alias(name))
    samples = listed(spread_report_of(log, requests), "samples", ["k", "tick_us", "time", "bid", "ask", "spread"], True)
    ladders = listed(spread_report_ladders_of(log, requests), "ladder", ["price", "buy", "sell", "level_rank"], False)
    every = parsed_requests(requests).select(*KEY, "reason").join(samples, KEY, "left").join(ladders, KEY, "left")
    return every.withColumn("ladder", F.when(F.col("reason").isNull(), F.coalesce("ladder", F.array())))


def spread_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every spread request with its complete answer or the reason of its rejection."""
    t = Tables(spark, folder)
    return answers(t.order_log(), t.spread_requests())
