"""Helpers for writing small Parquet input tables from Python dicts."""

import datetime
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopgrade.operators import tabs
from shopgrade.sources.folders import Folder
from shopgrade.sources.schemas import COLUMNS, MONEY

DEFAULT_PAST_DATE = "2020-01-01"

_FILTERS_TYPE = pa.list_(
    pa.struct({"column_name": pa.string(), "allowed": pa.list_(pa.string())})
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(18, 4),
}
_ROW_NUMBERED_TABLES = (
    "spend_sheet",
    "run_requests",
    "scorecard_routes",
    "config_weights",
    "config_bands",
)


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def instant(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema. Omitted nullable columns default to null."""
    schema = COLUMNS[table_name]
    defaults = {
        c: DEFAULT_PAST_DATE for c, dtype in schema.items() if dtype == "timestamp"
    }
    if table_name in _ROW_NUMBERED_TABLES:
        defaults |= {c: "" for c, dtype in schema.items() if dtype == "string"}
        rows = [
            {next(iter(schema)): row_num, **row}
            for row_num, row in enumerate(rows, start=1)
        ]
    rows = [defaults | {"client_id": "shop"} | dict(row) for row in rows]
    return pa.table(
        {
            column: pa.array(
                [_cast_value(row.get(column), dtype) for row in rows],
                _to_arrow_type(dtype),
            )
            for column, dtype in schema.items()
        }
    )


def append_file(
    input_dir: Path | str, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else table(table_name, rows)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def overwrite_first_file(
    input_dir: Path | str, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Overwrite a table's first part file with the given rows."""
    pq.write_table(
        table(table_name, rows),
        Path(input_dir) / f"{table_name}.parquet" / "part-000.parquet",
    )


def write_tables(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables and return the directory path. Omitted tables are written empty."""
    for table_name in COLUMNS:
        append_file(input_dir, table_name, tables.get(table_name, ()))
    return str(input_dir)


def workbook(
    scorecard: str,
    metrics: Mapping[str, object],
    windows: Mapping[str, object],
    segments: Mapping[str, object] | None = None,
    long_term: Mapping[tuple[str, str], object] | None = None,
    url: str | None = None,
    **band_tabs: Mapping[str, Mapping[object, str]],
) -> dict[str, list[dict]]:
    """Build a workbook's route, weight and band rows. Ranks follow input order, two rows each."""
    url = url or f"workbooks/{scorecard}"
    weight_tabs = {
        tabs.METRIC_TAB: [({"column_name": k}, w) for k, w in metrics.items()],
        tabs.WINDOW_TAB: [({"date_field": k}, w) for k, w in windows.items()],
        tabs.SEGMENT_TAB: [({"segment": k}, w) for k, w in (segments or {}).items()],
        tabs.LONG_TERM_TAB: [
            ({"column_name": m, "date_field": d}, w)
            for (m, d), w in (long_term or {}).items()
        ],
    }
    return {
        "scorecard_routes": [{"super_agent": scorecard, "url": url}],
        "config_weights": [
            {
                "url": url,
                "tab": tab,
                "weight": str(weight),
                "weight_rank": str(2 + i // 2),
                **key,
            }
            for tab, rows in weight_tabs.items()
            for i, (key, weight) in enumerate(rows)
        ],
        "config_bands": [
            {"url": url, "tab": tab, "column_name": metric, "grade": grade}
            | {"low_interval": str(lower_bound), "high_interval": "0"}
            for tab, bands_by_metric in band_tabs.items()
            for metric, bands in bands_by_metric.items()
            for lower_bound, grade in bands.items()
        ],
    }


def combine_workbooks(*workbooks: Mapping[str, list[dict]]) -> dict[str, list[dict]]:
    """Concatenate the workbooks' config rows. The first workbook for each scorecard is active."""
    return {
        name: [row for config in workbooks for row in config[name]]
        for name in workbooks[0]
    }


@contextmanager
def stopped_before_commit(table_name: str, skip: int = 0) -> Iterator[None]:
    """Inject a failure between a table's file write and commit, and expect the block to raise."""
    original_create = Folder.create
    commit_attempts = []

    def failing_create(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            commit_attempts.append(name)
            if len(commit_attempts) > skip:
                raise OSError("simulated stop")
        original_create(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Folder, "create", failing_create)
        yield


def _to_arrow_type(dtype: str) -> pa.DataType:
    return _ARROW_TYPES.get(dtype, _FILTERS_TYPE)


def _cast_value(value: object, dtype: str) -> object:
    if value is not None and dtype == MONEY:
        return Decimal(str(value))
    if isinstance(value, str) and dtype in ("date", "timestamp"):
        return parse_date(value) if dtype == "date" else instant(value)
    return value
