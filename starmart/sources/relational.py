"""JDBC-backed source table and watermark store."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import (
    FIRST_CODE,
    LAST_CODE,
    has_date_within,
    has_valid_date,
    validate_date_code,
)
from starmart.operators.ordering import get_max_value
from starmart.schemas import (
    LOAD_WATERMARK,
    SALES,
    enforce_schema,
    build_schema,
    empty_frame,
    get_undeclared_fields,
)
from starmart.sources.mark import Watermark
from starmart.sources.scratch import scratch_folder

URL_SETTING = "spark.starmart.jdbc.url"


@dataclass(frozen=True)
class _Dialect:
    """SQL templates for identifier quoting, casting to comparable text, binary comparison, substring and modulo."""

    name: str = '"{}"'
    comparable: str = "{}"
    exact: str = "{}"
    letter: str = "SUBSTR({}, {}, 1)"
    remainder: str = "MOD({}, {})"


# In Db2 and Derby, Spark creates text columns as CLOBs, which can only be compared after a cast.
_DIALECTS = {
    "db2": _Dialect(comparable="CAST({} AS VARCHAR(8))"),
    "derby": _Dialect(comparable="CAST({} AS VARCHAR(8))"),
    "mariadb": _Dialect(name="`{}`", exact="CAST({} AS BINARY)"),
    "mysql": _Dialect(name="`{}`", exact="CAST({} AS BINARY)"),
    "sqlserver": _Dialect(
        exact="{} COLLATE Latin1_General_BIN2",
        letter="SUBSTRING({}, {}, 1)",
        remainder="({} % {})",
    ),
}

# Rows with a skewed date code are distributed across connections by revenue modulo this prime.
_CHECKSUM_MODULUS = 9973


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the JDBC URL from the session configuration.

    If unset, local mode falls back to a new embedded Derby database, which needs no server. Other processes
    cannot open an embedded database, so a cluster requires an explicit URL.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return url
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    db_path = scratch_folder(spark, "database").path
    if not db_path.startswith("file:"):
        db_path = f"{tempfile.mkdtemp(prefix='starmart-')}/database"
    return f"jdbc:derby:{db_path.removeprefix('file:')};create=true"


@dataclass(frozen=True)
class RelationalSource:
    """A JDBC table with the business columns and any extras, accessed over about ``connections`` connections.

    Database predicates are only a prefilter. The collation may ignore case or trailing spaces, so Spark
    re-evaluates every condition by code point. ``column_names`` maps business columns to their database names
    where they differ. ``timeout_seconds`` is the timeout for each statement.
    """

    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    column_names: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: int = 2 * 60 * 60

    def append(self, sales_df: DataFrame) -> None:
        """Insert the business columns of ``sales_df``, creating the table if it does not exist.

        Each task inserts in a single transaction, so a task that fails before committing leaves no partial writes.
        """
        df = enforce_schema(sales_df, SALES, self.table).withColumnsRenamed(
            dict(self.column_names)
        )
        df.repartition(self.connections).write.jdbc(
            self.url, self.table, "append", self.options
        )

    def check(self, spark: SparkSession) -> None:
        """Raise an error unless the table is reachable and has the business columns."""
        self._fetch(spark, [])

    def extract_above(
        self, spark: SparkSession, watermark: str, max_code: str = LAST_CODE
    ) -> DataFrame:
        """Extract rows with a valid date code above ``watermark``, capped at ``max_code`` and the current maximum.

        The read is split into partitions of similar row counts: ranges of codes, or buckets of a skewed code.
        """
        code_counts = self._rows_per_code(spark, watermark, max_code)
        upper_bound = code_counts[-1][0] if code_counts else watermark
        return self._fetch(spark, self._parts(code_counts)).filter(
            has_date_within(watermark, upper_bound)
        )

    def extract_invalid(self, spark: SparkSession) -> DataFrame:
        """Extract rows without a valid date code. If the database compares case-insensitively, all rows are fetched."""
        code = self.dialect.exact.format(self._date_column)
        digits = ", ".join(f"'{digit}'" for digit in range(10))
        format_checks = [
            f"{code} LIKE 'DT%'",
            f"{code} NOT LIKE 'dt%'",
            f"{code} NOT LIKE '________%'",
        ]
        digit_check = " AND ".join(
            f"{self.dialect.letter.format(code, position)} IN ({digits})"
            for position in range(3, 8)
        )
        valid_flag = f"CASE WHEN {code} LIKE '_______' THEN CASE WHEN {' AND '.join(format_checks)} AND {digit_check} THEN 1 END END"
        return self._fetch(spark, [f"{valid_flag} IS NULL"]).filter(~has_valid_date())

    @property
    def dialect(self) -> _Dialect:
        return _DIALECTS.get(self.url.split(":")[1], _Dialect())

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's JDBC reader and writer, including the connection properties."""
        defaults = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "queryTimeout": str(self.timeout_seconds),
        }
        return {**defaults, **self.properties, "pushDownPredicate": "false"}

    def _fetch(self, spark: SparkSession, predicates: Sequence[str]) -> DataFrame:
        df = spark.read.jdbc(
            self.url,
            self.table,
            predicates=list(predicates) or ["1 = 0"],
            properties=self.options,
        )
        df = df.withColumnsRenamed(
            {db_column: column for column, db_column in self.column_names.items()}
        )
        return enforce_schema(
            df, build_schema(SALES, get_undeclared_fields(df, *SALES.names)), self.table
        )

    def _parts(self, code_counts: list[tuple[str, int]]) -> list[str]:
        """Build JDBC partition predicates that balance the rows of the given codes across connections."""
        rows_per_connection = (
            sum(row_count for _, row_count in code_counts) / self.connections
        )
        skew_buckets = {
            code: math.ceil(row_count / rows_per_connection)
            for code, row_count in code_counts
            if row_count > 2 * rows_per_connection
        }
        revenue_hash = self.dialect.remainder.format(
            f"COALESCE({self._column('revenue')}, 0)", _CHECKSUM_MODULUS
        )
        predicates = [
            f"{self._between(code, code)} AND ABS({self.dialect.remainder.format(revenue_hash, num_buckets)}) = {bucket}"
            for code, num_buckets in skew_buckets.items()
            for bucket in range(num_buckets)
        ]
        unskewed_counts = [
            (code, row_count)
            for code, row_count in code_counts
            if code not in skew_buckets
        ]
        for lower, upper in split_balanced_ranges(
            unskewed_counts, max(self.connections - len(predicates), 1)
        ):
            skew_exclusions = [
                f"NOT ({self._between(code, code)})"
                for code in skew_buckets
                if lower < code < upper
            ]
            predicates.append(
                " AND ".join([self._between(lower, upper), *skew_exclusions])
            )
        return predicates

    def _rows_per_code(
        self, spark: SparkSession, watermark: str, max_code: str
    ) -> list[tuple[str, int]]:
        """Count rows per date code above ``watermark`` in the database. Return at most 100,000 sorted pairs."""
        try:
            range_predicate = self._between(watermark or FIRST_CODE, max_code)
        except ValueError:
            range_predicate = self._between(FIRST_CODE, LAST_CODE)
        subquery = f"SELECT {self._date_column} AS code FROM {self.table} WHERE {range_predicate}"
        query = f"(SELECT code, COUNT(*) AS sales FROM ({subquery}) codes GROUP BY code) counted"
        counts_df = spark.read.jdbc(self.url, query, properties=self.options)
        # If the collation treats 'dt00001 ' and 'DT00001' as equal, either may be returned as the group key.
        return sorted(
            counts_df.selectExpr(
                "upper(rtrim(code)) AS date_id", "bigint(sales) AS sales"
            )
            .filter(has_date_within(watermark, max_code))
            .groupBy("date_id")
            .agg(F.sum("sales"))
            .collect()
        )

    def _between(self, lower: str, upper: str) -> str:
        return f"{self._date_column} BETWEEN '{validate_date_code(lower)}' AND '{validate_date_code(upper)}'"

    def _column(self, name: str) -> str:
        return self.dialect.name.format(self.column_names.get(name, name))

    @property
    def _date_column(self) -> str:
        return self.dialect.comparable.format(self._column("date_id"))


@dataclass(frozen=True)
class DatabaseMark:
    """Stores the watermark in the ``last_load`` column of a single-row ``table`` in the ``source`` database."""

    spark: SparkSession
    source: RelationalSource
    table: str

    def create(self) -> DatabaseMark:
        """Create the table if it does not exist. An empty table means that nothing has been loaded."""
        options = self.source.options | {
            "createTableColumnTypes": "last_load VARCHAR(32)"
        }
        empty_frame(self.spark, LOAD_WATERMARK).write.jdbc(
            self.source.url, self.table, "append", options
        )
        return self

    def read(self) -> Watermark:
        return Watermark(get_max_value(self._rows(), "last_load", default=""))

    def store(self, watermark: Watermark) -> None:
        (column,) = (
            self.source.dialect.name.format(c)
            for c in self._rows().columns
            if c.lower() == "last_load"
        )
        if not self._execute(
            f"UPDATE {self.table} SET {column} = ?", watermark.last_load
        ):
            self._execute(
                f"INSERT INTO {self.table} ({column}) VALUES (?)", watermark.last_load
            )

    set_back = store

    def _rows(self) -> DataFrame:
        return self.spark.read.jdbc(
            self.source.url, self.table, properties=self.source.options
        )

    def _execute(self, sql: str, value: str) -> int:
        """Execute ``sql`` directly over JDBC and return the number of affected rows.

        Spark can only append or overwrite, and a failure during an overwrite would lose the watermark.
        """
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.source.properties))
        with (
            closing(
                java.sql.DriverManager.getConnection(self.source.url, properties)
            ) as connection,
            closing(connection.prepareStatement(sql)) as statement,
        ):
            statement.setQueryTimeout(self.source.timeout_seconds)
            statement.setString(1, value)
            return statement.executeUpdate()


def split_balanced_ranges(
    value_counts: list[tuple[str, int]], max_ranges: int
) -> list[tuple[str, str]]:
    """Split sorted (value, row count) pairs into at most ``max_ranges`` inclusive ranges of similar row counts."""
    total_rows = sum(row_count for _, row_count in value_counts)
    ranges: dict[int, tuple[str, str]] = {}
    cumulative_rows = 0
    for value, row_count in value_counts:
        range_index = cumulative_rows * max_ranges // total_rows
        lower, _ = ranges.get(range_index, (value, value))
        ranges[range_index] = (lower, value)
        cumulative_rows += row_count
    return list(ranges.values())
