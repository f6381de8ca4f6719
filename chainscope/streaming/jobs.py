"""The streaming jobs: monthly counts, daily features, donor totals and raw
line ingestion.  Each ``run_*`` function processes everything available at
its sources (``availableNow``) and returns the output table; calling it again
with the same folders resumes from the checkpoint."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.functions.text import contains_address
from chainscope.operators import activity as act
from chainscope.operators import features as feat
from chainscope.sources import lines as ln
from chainscope.sources.daytable import DailyTable, KeyedTable
from chainscope.streaming.store import DEFAULT_BUCKETS, BatchStore

TRANSACTIONS_SCHEMA = ("tx_hash string, block_hash string, time bigint, "
                       "tx_in_count int, tx_out_count int")
VOUT_SCHEMA = "hash string, value decimal(20,8), n int, address string"
VIN_SCHEMA = "txid string, tx_hash string, vout int"
BLOCKS_SCHEMA = "height bigint, hash string, time bigint, difficulty double"
LINES_SCHEMA = "file string, line_no bigint, line string"


def _stream(spark: SparkSession, path: str, schema: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _run(query_df: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    q = (query_df.writeStream.outputMode(output_mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- monthly counts

def run_monthly_transactions_stream(spark: SparkSession, source: str, root: str,
                                    files_per_batch: int = 1) -> DataFrame:
    """Monthly transaction counts (2009-01..2014-12) over a transactions stream.

    The running count per month is Structured Streaming state (one row per
    month, so it stays small with no watermark: late rows, however late,
    still reach their month).  Each batch's updated months are merged into
    the output table under the batch id.
    """
    rows = _stream(spark, source, TRANSACTIONS_SCHEMA, files_per_batch)
    counts = (act.filter_months(rows.select("time"))
              .groupBy(act.utc_month("time").alias("month"))
              .agg(F.count(F.lit(1)).alias("number_transactions")))
    out = KeyedTable(spark, f"{root}/monthly", ["month", "number_transactions"], ("month",))

    def publish(batch: DataFrame, batch_id: int) -> None:
        out.merge(batch, batch.select("month"), f"batch-{batch_id}")

    _run(counts, publish, f"{root}/_checkpoint", "update")
    if not out.exists():
        return spark.createDataFrame([], "month string, number_transactions bigint")
    return out.current()


# ---------------------------------------------------------------- daily features

_DELTA_COLUMNS = ["date", "n_tx", "n_pairs", "volume", "n_blocks", "difficulty"]


def _tagged(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    return df.select(F.lit(table).alias("table"),
                     F.struct(*[F.col(c) for c in cols]).alias(table))


def _delta(date: DataFrame, **values) -> DataFrame:
    sel = [F.col("date")]
    for c in _DELTA_COLUMNS[1:]:
        v = values.get(c)
        default = F.lit(None).cast("decimal(38,8)") if c == "volume" else (
            F.lit(None).cast(act.EXACT_SUM_TYPE) if c == "difficulty" else F.lit(0).cast("bigint"))
        sel.append((v if v is not None else default).alias(c))
    return date.select(*sel)


def _pair_volume(tx: DataFrame, vout: DataFrame) -> DataFrame:
    """Per day: output-transaction pairs and their value sum (copies multiply)."""
    days = act.transaction_day_counts(tx)
    per_tx = act.output_sums_by_hash(vout)
    j = per_tx.join(days, per_tx["hash"] == days["tx_hash"])
    return j.groupBy("date").agg(
        F.sum(F.col("n_rows") * F.col("copies")).alias("n_pairs"),
        F.sum(F.col("value_sum") * F.col("copies").cast("decimal(10,0)")).cast("decimal(38,8)")
        .alias("volume"))


def run_daily_features_stream(spark: SparkSession, transactions: str, vout: str, blocks: str,
                              root: str, files_per_batch: int = 1,
                              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keep the daily feature table current while all three tables stream in.

    A batch's change to each day is: its new transactions and blocks, plus
    the output pairs it creates - new outputs with all transactions so far,
    and new transactions with outputs stored before the batch.  Stored rows
    are bucketed by transaction hash, so those pairings read only the buckets
    of the batch's hashes.  Per-day changes are stored per batch (bucketed by
    day); the changed days are re-summed from them and merged into the table.
    """
    streams = [
        _tagged(_stream(spark, transactions, TRANSACTIONS_SCHEMA, files_per_batch),
                "transactions", ["tx_hash", "time"]),
        _tagged(_stream(spark, vout, VOUT_SCHEMA, files_per_batch), "vout", ["hash", "value"]),
        _tagged(_stream(spark, blocks, BLOCKS_SCHEMA, files_per_batch), "blocks", ["time", "difficulty"]),
    ]
    arrivals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    tx_store = BatchStore(spark, f"{root}/rows/transactions", ["tx_hash"], buckets)
    vout_store = BatchStore(spark, f"{root}/rows/vout", ["hash"], buckets)
    deltas = BatchStore(spark, f"{root}/deltas", ["date"], buckets)
    table = DailyTable(spark, f"{root}/daily_features", feat.FEATURE_COLUMNS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if table.exists() and table.has_merge(f"batch-{batch_id}"):
            return
        batch = batch.persist()
        new_tx = batch.where(F.col("table") == "transactions").select("transactions.*")
        new_vout = batch.where(F.col("table") == "vout").select("vout.*")
        new_blocks = batch.where(F.col("table") == "blocks").select("blocks.*")
        dated_new_tx = new_tx.where(F.col("time").isNotNull())
        old_vout = vout_store.before(batch_id, new_vout, keys=dated_new_tx.select("tx_hash"))
        old_tx = tx_store.before(batch_id, new_tx, keys=new_vout.select("hash"))
        all_tx = old_tx.unionByName(new_tx).where(F.col("time").isNotNull())
        parts = [
            _delta(act.daily_transaction_count(dated_new_tx).withColumnRenamed(
                "number_transactions", "n_tx"), n_tx=F.col("n_tx")),
            _delta(_pair_volume(all_tx, new_vout), n_pairs=F.col("n_pairs"), volume=F.col("volume")),
            _delta(_pair_volume(dated_new_tx, old_vout), n_pairs=F.col("n_pairs"), volume=F.col("volume")),
            _delta(new_blocks.where(F.col("time").isNotNull())
                   .groupBy(act.utc_day("time").alias("date"))
                   .agg(F.count(F.lit(1)).alias("number_blocks"),
                        F.sum(F.col("difficulty").cast(act.EXACT_SUM_TYPE)).alias("difficulty")),
                   n_blocks=F.col("number_blocks"), difficulty=F.col("difficulty")),
        ]
        change = reduce(DataFrame.unionByName, parts).groupBy("date").agg(
            F.sum("n_tx").alias("n_tx"), F.sum("n_pairs").alias("n_pairs"),
            F.sum("volume").alias("volume"), F.sum("n_blocks").alias("n_blocks"),
            F.sum("difficulty").alias("difficulty")).persist()
        for store, rows in ((tx_store, new_tx.select("tx_hash", "time")),
                            (vout_store, new_vout.select("hash", "value")), (deltas, change)):
            if not store.has(batch_id):
                store.append(rows, batch_id)
        changed = change.select("date")
        stored = deltas.rows()
        if stored is not None:
            history = deltas.before(batch_id + 1, change, keys=changed)
            totals = (history.join(changed, "date", "left_semi").groupBy("date")
                      .agg(F.sum("n_tx").alias("n_tx"), F.sum("n_pairs").alias("n_pairs"),
                           F.sum("volume").alias("volume"), F.sum("n_blocks").alias("n_blocks"),
                           F.sum("difficulty").alias("difficulty")))
            rows = totals.where((F.col("n_tx") > 0) & (F.col("n_pairs") > 0)
                                & (F.col("n_blocks") > 0)).select(
                "date", F.col("n_tx").alias("number_transactions"),
                F.col("volume").cast("decimal(30,8)").alias("volume_transacted_btc"),
                (F.col("difficulty").cast("double") / F.col("n_blocks"))
                .alias("blocks_average_difficulty_per_day"),
                F.col("n_blocks").alias("number_blocks"),
                F.col("difficulty").cast("double").alias("combined_block_difficulty_per_day"))
            table.merge(rows, changed, f"batch-{batch_id}")
        change.unpersist()
        batch.unpersist()

    _run(arrivals, apply, f"{root}/_checkpoint")
    if not table.exists():
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in zip(feat.FEATURE_COLUMNS, feat.FEATURE_TYPES)))
    return table.current()


# ---------------------------------------------------------------- donor totals

def _kept(rows: DataFrame) -> DataFrame:
    """``rows``, computed and cached: the planner then knows how few they are, and
    broadcasts them to the ledger's rows instead of shuffling those."""
    rows = rows.persist()
    rows.count()
    return rows


def _payments(targets: DataFrame) -> DataFrame:
    """Per transaction that pays the target: how many of its outputs do."""
    return targets.groupBy(F.col("hash").alias("pay_hash")).agg(F.count(F.lit(1)).alias("w"))


def _funding(inputs: DataFrame, payments: DataFrame) -> DataFrame:
    """The inputs of the paying transactions, each with its number of target outputs."""
    return (inputs.join(payments, inputs["txid"] == payments["pay_hash"])
            .select(inputs["tx_hash"], inputs["vout"], payments["w"]))


def _contributions(funding: DataFrame, spent: DataFrame) -> DataFrame:
    """Per donor address: value and pairs over (target output, input, spent output) matches."""
    s = spent.select(F.col("hash").alias("s_hash"), F.col("n").alias("s_n"), "address", "value")
    matched = funding.join(s, (funding["tx_hash"] == s["s_hash"]) & (funding["vout"] == s["s_n"]))
    return (matched.where(F.col("address").isNotNull()).groupBy("address")
            .agg(F.sum(F.col("value") * F.col("w").cast("decimal(10,0)")).cast("decimal(38,8)").alias("btc"),
                 F.sum("w").alias("pairs")))


def run_donations_stream(spark: SparkSession, vout: str, vin: str, target: str, root: str,
                         files_per_batch: int = 1, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keep every donor's total to ``target`` current as outputs and inputs stream in.

    A batch adds the matches that involve at least one of its rows: a new
    target output with any input and spent output; an old target output with
    a new input and any spent output; old target outputs and inputs with a
    newly arrived spent output.  The three cases are disjoint, so summing
    them over batches gives the full total in any arrival order.

    Stored rows are bucketed by the key each case looks them up by: outputs
    by hash, inputs both by spending and by spent transaction.  Each case reads
    only the buckets its keys touch.  The target outputs, few beside the ledger,
    are read whole, and each case meets them before it looks for spent outputs.
    """
    arrivals = (_tagged(_stream(spark, vout, VOUT_SCHEMA, files_per_batch), "vout",
                        ["hash", "value", "n", "address"])
                .unionByName(_tagged(_stream(spark, vin, VIN_SCHEMA, files_per_batch), "vin",
                                     ["txid", "tx_hash", "vout"]), allowMissingColumns=True))
    outputs = BatchStore(spark, f"{root}/rows/vout", ["hash"], buckets)
    target_outputs = BatchStore(spark, f"{root}/rows/target_outputs", ["hash"], buckets)
    inputs_by_payer = BatchStore(spark, f"{root}/rows/vin_by_txid", ["txid"], buckets)
    inputs_by_spent = BatchStore(spark, f"{root}/rows/vin_by_tx_hash", ["tx_hash"], buckets)
    deltas = BatchStore(spark, f"{root}/deltas", ["address"], buckets)
    out = KeyedTable(spark, f"{root}/donor_totals", ["address", "total_btc"], ("address",))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if out.exists() and out.has_merge(f"batch-{batch_id}"):
            return
        batch = batch.persist()
        new_v = batch.where(F.col("table") == "vout").select("vout.*")
        new_i = batch.where(F.col("table") == "vin").select("vin.*")
        new_t = new_v.where(contains_address("address", target)).select("hash")

        new_payments = _kept(_payments(new_t))
        old_payments = _kept(_payments(target_outputs.before(batch_id, new_t)))
        # A new target output with any input, or an earlier one with a new input; any spent output.
        inputs = inputs_by_payer.before(batch_id, new_i, keys=new_payments.select("pay_hash")).unionByName(new_i)
        funding = _kept(_funding(inputs, new_payments).unionByName(_funding(new_i, old_payments)))
        spent = outputs.before(batch_id, new_v, keys=funding.select("tx_hash")).unionByName(new_v)
        # Earlier target outputs and inputs, with a newly arrived spent output.
        old_inputs = inputs_by_spent.before(batch_id, new_i, keys=new_v.select("hash"))
        old_funding = _kept(_funding(old_inputs, old_payments))
        change = _contributions(funding, spent).unionByName(_contributions(old_funding, new_v)).groupBy("address").agg(
            F.sum("btc").alias("btc"), F.sum("pairs").alias("pairs")).persist()
        for store, rows in ((outputs, new_v), (target_outputs, new_t), (inputs_by_payer, new_i),
                            (inputs_by_spent, new_i), (deltas, change)):
            if not store.has(batch_id):
                store.append(rows, batch_id)
        if deltas.rows() is not None:
            changed = change.select("address")
            totals = (deltas.before(batch_id + 1, change, keys=changed)
                      .join(changed, "address", "left_semi").groupBy("address")
                      .agg(F.coalesce(F.sum("btc"), F.lit(0)).cast("decimal(30,8)").alias("total_btc")))
            out.merge(totals, changed, f"batch-{batch_id}")
        for df in (new_payments, old_payments, funding, old_funding, change, batch):
            df.unpersist()

    _run(arrivals, apply, f"{root}/_checkpoint")
    if not out.exists():
        return spark.createDataFrame([], "address string, total_btc decimal(30,8)")
    return out.current()


# ---------------------------------------------------------------- raw lines

def run_raw_lines_ingest(spark: SparkSession, source: str, root: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Classify raw export lines as they stream in, in any order.

    A file's header is the text at its lowest line number seen so far.  New
    lines are classified with the current headers; if a batch brings a lower
    line number (so a file's header changes), that file's stored lines may be
    classified again.  Accepted lines are appended to one typed table per
    file and rejected ones to the quarantine, both tagged with the batch;
    the status table keeps the latest classification of every line.  A new
    header changes only lines that equal it or the header before it, so the
    others are not written again.
    """
    lines_store = BatchStore(spark, f"{root}/rows/lines", ["file"])
    statuses = KeyedTable(spark, f"{root}/status", ["file", "line_no", "status"], ("file", "line_no"))
    header_store = KeyedTable(spark, f"{root}/headers", ["file", "line_no", "line"], ("file",))
    typed_root = f"{root}/typed"
    quarantine = BatchStore(spark, f"{root}/quarantine", ["file"])
    done = BatchStore(spark, f"{root}/done", ["done_batch"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if done.has(batch_id):
            return
        merge_id = f"batch-{batch_id}"
        batch = batch.persist()
        known = (header_store.current(exclude_merge=merge_id) if header_store.exists()
                 else spark.createDataFrame([], LINES_SCHEMA))
        firsts = batch.groupBy("file").agg(F.min("line_no").alias("line_no"), F.min_by("line", "line_no").alias("line"))
        changed = (firsts.join(known.toDF("file", "old_line_no", "old_line"), "file", "left")
                   .where("old_line_no is null or line_no < old_line_no").persist())
        headers = (known.join(changed, "file", "left_anti").unionByName(changed.select(known.columns))
                   .select("file", F.col("line").alias("header")))
        texts = changed.where("old_line != line").select("file", F.explode(F.array("old_line", "line")).alias("line"))
        redo = batch.limit(0)
        if not texts.isEmpty():
            redo = lines_store.before(batch_id, batch, keys=texts.select("file")).join(texts, ["file", "line"], "left_semi")
        todo = batch.select("file", "line_no", "line").unionByName(redo.select("file", "line_no", "line"))
        classified = ln.classify(todo, headers).persist()
        if not lines_store.has(batch_id):
            lines_store.append(batch.select("file", "line_no", "line"), batch_id)
        ok = classified.where(F.col("status") == "accepted")
        for name, parser in ln.PARSERS.items():
            typed = BatchStore(spark, f"{typed_root}/{name.removesuffix('.csv')}", ["line_no"])
            if not typed.has(batch_id):
                typed.append(parser(ok.where(F.col("file") == name)), batch_id)
        if not quarantine.has(batch_id):
            quarantine.append(classified.where(F.col("status") != "accepted")
                              .select("file", "line_no", "line", "status"), batch_id)
        statuses.merge(classified.select("file", "line_no", "status"),
                       classified.select("file", "line_no"), merge_id)
        if not changed.isEmpty():
            header_store.merge(changed.select(known.columns), changed.select("file"), merge_id)
        done.append(spark.createDataFrame([(batch_id,)], "done_batch bigint"), batch_id)
        for df in (classified, changed, batch):
            df.unpersist()

    _run(_stream(spark, source, LINES_SCHEMA, files_per_batch), apply, f"{root}/_checkpoint")
    if not statuses.exists():
        return spark.createDataFrame([], "file string, line_no bigint, status string")
    return statuses.current()


def _latest_per_line(rows: DataFrame, statuses: DataFrame, keep) -> DataFrame:
    """The newest row of each line whose current status passes ``keep``."""
    from pyspark.sql import Window

    newest = Window.partitionBy("file", "line_no").orderBy(F.col("batch").desc())
    current = statuses.where(keep(F.col("status"))).select("file", "line_no")
    return (rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1)
            .join(current, ["file", "line_no"], "left_semi").drop("_r", "batch", "bucket"))


def ingested_lines(spark: SparkSession, root: str, file: str) -> DataFrame:
    """Typed rows of ``file`` whose lines are accepted under the latest headers.

    Lines appended before a file's header changed are resolved here: only the
    newest version of each line counts, and only if it is still accepted.
    """
    statuses = KeyedTable(spark, f"{root}/status", ["file", "line_no", "status"],
                          ("file", "line_no")).current().where(F.col("file") == file)
    typed = BatchStore(spark, f"{root}/typed/{file.removesuffix('.csv')}", ["line_no"]).rows()
    if typed is None:
        raise FileNotFoundError(f"no accepted lines of {file} in {root}")
    typed = typed.withColumn("file", F.lit(file))
    return _latest_per_line(typed, statuses, lambda s: s == "accepted").drop("file")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines with their status under the latest headers."""
    statuses = KeyedTable(spark, f"{root}/status", ["file", "line_no", "status"],
                          ("file", "line_no")).current()
    rows = BatchStore(spark, f"{root}/quarantine", ["file"]).rows()
    if rows is None:
        return spark.createDataFrame([], f"{LINES_SCHEMA}, status string")
    return _latest_per_line(rows, statuses, lambda s: s != "accepted")


__all__ = [
    "ingested_lines",
    "quarantined_lines",
    "run_daily_features_stream",
    "run_donations_stream",
    "run_monthly_transactions_stream",
    "run_raw_lines_ingest",
]
