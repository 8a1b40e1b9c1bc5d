"""The stock ledger over a stream of movements, with product state kept across micro-batches.

Rows are validated as they arrive; rows with no product need no state and go straight to their
own sink. The rest are grouped by product with ``applyInPandasWithState``: each group's rows of
one micro-batch are sorted by seq and folded from the stored state (stock, prices, opened seq,
last applied seq), which Spark checkpoints with the progress, so a restart resumes where it
stopped. A product's rows are held as Arrow columns and folded slice by slice, so that a busy
product fits in its task. State never expires: stock does not go stale. A row whose seq is not above its
product's last applied seq is labelled 'late' and changes nothing.

The output is an append-only parquet folder per sink; the file sink commits each micro-batch
exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.operators.ledger import FOLD_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA, ProductState, ledger_row
from tessera.plans.store import MONEY, VALIDATED_COLUMNS, validate_movements, with_text_basket
from tessera.session import new_run_dir
from tessera.sources.tables import table_path
from tessera.streaming.common import read_stream

STATE_SCHEMA = "present boolean, stock bigint, unit_cost string, unit_price string, opened_seq bigint, last_seq bigint"

#: Rows of a product that are Python objects at a time.
SLICE_ROWS = 10_000
_WORD = pa.dictionary(pa.int32(), pa.string())
#: What a product's rows are held as; the product itself is the group's key.
_HELD = {
    "seq": pa.int64(), "basket_id": pa.string(), "op": _WORD, "quantity": pa.int32(), "purchase_price": pa.decimal128(15, 2),
    "selling_price": pa.decimal128(15, 2), "reject_reason": _WORD, "prices_valid": pa.bool_(),
}


def _dec(v):
    return None if v is None else Decimal(v)


def _in_seq_order(chunks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All rows of the chunks by seq, in slices; rows without one come last."""
    held: dict[str, list[pa.Array]] = {c: [] for c in _HELD}
    for chunk in chunks:
        for c, kind in _HELD.items():
            held[c].append(pa.array(chunk[c], kind, from_pandas=True))
    columns = {c: pa.chunked_array(held.pop(c), kind).unify_dictionaries().combine_chunks() for c, kind in _HELD.items()}
    rows = pa.table(columns)
    order = pc.sort_indices(rows, [("seq", "ascending")])
    for start in range(0, len(order), SLICE_ROWS):
        yield rows.take(order.slice(start, SLICE_ROWS)).to_pandas().astype({"op": object, "reject_reason": object})


def _fold_group(key, chunks, state):
    """Fold one product's rows of this micro-batch, in seq order, from its stored state."""
    if state.exists:
        present, stock, cost, price, opened, last = state.get
        ps = ProductState(bool(present), int(stock), _dec(cost), _dec(price), opened, last)
    else:
        ps = ProductState()
    for rows in _in_seq_order(chunks):
        rows["product"] = key[0]
        out = [ledger_row(ps, row, detect_late=True) for row in zip(*(rows[c].tolist() for c in VALIDATED_COLUMNS))]
        yield pd.DataFrame.from_records(out, columns=LEDGER_COLUMNS)
    state.update(
        (
            ps.present,
            ps.stock,
            None if ps.unit_cost is None else str(ps.unit_cost),
            None if ps.unit_price is None else str(ps.unit_price),
            ps.opened_seq,
            ps.last_seq,
        )
    )


def start_ledger_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None, available_now: bool = True
):
    """Start the two streaming queries (products, rows without product) and return them."""
    valid = validate_movements(read_stream(spark, source, "movements", max_files))
    keyed = (
        with_text_basket(valid.where(F.col("product").isNotNull()))
        .groupBy("product")
        .applyInPandasWithState(_fold_group, FOLD_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
        .withColumn("basket_id", F.col("basket_id").cast("bigint"))
    )
    no_product = valid.where(F.col("product").isNull()).select(
        "seq", "basket_id", "op", "product", "quantity",
        F.col("reject_reason").alias("status"),
        F.lit(0).cast("bigint").alias("stock_after"),
        F.lit(None).cast(MONEY).alias("unit_cost"),
        F.lit(None).cast(MONEY).alias("unit_price"),
        F.lit(0).cast(MONEY).alias("revenue"),
        F.lit(0).cast(MONEY).alias("cost"),
    )
    queries = []
    for name, df in (("products", keyed), ("no_product", no_product)):
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start(f"{output}/{name}"))
    return queries


def read_ledger_output(spark: SparkSession, output: str) -> DataFrame:
    """The ledger rows written so far by both sinks."""
    parts = [spark.read.schema(LEDGER_SCHEMA).parquet(f"{output}/{name}") for name in ("products", "no_product")]
    return parts[0].unionByName(parts[1])


def stock_ledger_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Consume every movement available now and return the ledger written so far."""
    run = new_run_dir(spark, "stock_ledger_stream")
    output, checkpoint = output or f"{run}/out", checkpoint or f"{run}/checkpoint"
    for q in start_ledger_stream(spark, table_path(data_dir, "movements"), output, checkpoint, max_files):
        q.awaitTermination()
    return read_ledger_output(spark, output)
