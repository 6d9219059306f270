"""Merge CSV drops containing duplicates and corrections into one current row per transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, min_by, pmod, struct

from txrisk.incremental import BatchLog, UpsertTable
from txrisk.operators import csv_records
from txrisk.operators.reach import Reach
from txrisk.operators.skew import join_lookup
from txrisk.sources.csv_files import read_drop_lines
from txrisk.sources.folders import cleans_up, new_work_folder
from txrisk.sources.tables import materialize, get_table_path

LOAD_BATCHES = 2

_ID = "transaction_id"
_LINE_ORDER = ("file_name", "line_no", "line_id")


class CurrentTransactions:
    """The latest version of each transaction, determined by file name and then line number.

    All accepted lines are retained, so files can arrive in any order. Files are identified by name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, f"{path}/transactions", [_ID])
        self.quarantine = BatchLog(spark, f"{path}/quarantine")
        self._lines = BatchLog(spark, f"{path}/checked_lines")
        self._files = BatchLog(spark, f"{path}/loaded_files")

    def load(self, lines: DataFrame) -> None:
        """Complete any interrupted load, then ingest the numbered lines of all new files."""
        last_batch_no = next(self._lines.newest_first(), -1)
        if last_batch_no >= 0:
            self._apply(last_batch_no)
            lines = join_lookup(lines, self._files.read(), ["file_name"], "left_anti")
            if lines.isEmpty():
                return
        self._lines.append(csv_records.parse_lines(lines), last_batch_no + 1)
        self._apply(last_batch_no + 1)

    def _apply(self, batch_no: int) -> None:
        if self._files.has(batch_no):
            return
        parsed = self._lines.read([batch_no])
        self.quarantine.append(csv_records.rejected_lines(parsed), batch_no)
        affected_ids = materialize(
            csv_records.accepted_payments(parsed).select(_ID).distinct(), "ids"
        )
        accepted = csv_records.accepted_payments(self._lines.read(), *_LINE_ORDER)
        candidates = accepted.where(Reach.of(affected_ids, _ID).holds(_ID))
        self.table.upsert(
            _latest_versions(candidates.join(affected_ids, _ID, "left_semi")), batch_no
        )
        self._files.append(parsed.select("file_name").distinct(), batch_no)


@cleans_up
def run_csv_merge(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "csv"
) -> DataFrame:
    """Merge unprocessed CSV drops into the current transactions table."""
    transactions = CurrentTransactions(spark, output_path)
    transactions.load(read_drop_lines(spark, input_path, input_format, numbered=True))
    return transactions.table.read()


def merge_csv_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV drops incrementally and return each transaction's latest version."""
    transactions = CurrentTransactions(
        spark, new_work_folder(spark, "current-transactions")
    )
    lines = read_drop_lines(
        spark, get_table_path(data_dir, "csv_lines"), "parquet", numbered=True
    )
    for load_no in range(LOAD_BATCHES):
        transactions.load(
            lines.where(pmod(F.hash("file_name"), lit(LOAD_BATCHES)) <= load_no)
        )
    return transactions.table.read()


def _latest_versions(lines: DataFrame) -> DataFrame:
    data_cols = [name for name in lines.columns if name not in _LINE_ORDER]
    sort_key = struct(*_LINE_ORDER)
    versions = lines.groupBy(data_cols).agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        count("*").alias("lines"),
    )
    latest = max_by(struct(*data_cols, "last.file_name", "last.line_no"), "last")
    merged = versions.groupBy(_ID).agg(
        latest.alias("latest"),
        F.sum("lines").alias("line_count"),
        count("*").alias("version_count"),
        min_by("amount", "first").alias("first_amount"),
    )
    return merged.select("latest.*", "line_count", "version_count", "first_amount")
