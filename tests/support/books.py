"""Builders for small, hand-written test datasets. All names, numbers and notes are synthetic.

Rows are dictionaries keyed by the library's column names. Omitted columns use defaults: an invoice is
overdue, and a service is active and has been unassigned for a long time.
"""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.sources import schemas
from duebook.sources.schemas import View

VIEWS = {
    "invoices": schemas.INVOICES,
    "typed_invoices": schemas.TYPED_INVOICES,
    "changes": schemas.CHANGES,
    "tags": schemas.TAGS,
    "payers": schemas.PAYERS,
    "services": schemas.SERVICES,
    "assignments": schemas.ASSIGNMENTS,
}

_TEXT_PARSERS = {
    schemas.DATE: date.fromisoformat,
    schemas.TIMESTAMP: datetime.fromisoformat,
    schemas.AMOUNT: Decimal,
}


def invoice(invoice_id: int, **columns) -> dict:
    defaults = {
        "invoice_no": f"A-{invoice_id}",
        "amount": 100,
        "issued": "2025-06-01",
        "status": "PENDIENTE",
    }
    return {
        "id": invoice_id,
        **defaults,
        "period": "05-2025",
        "os_id": 1,
        "service_id": 1,
        **columns,
    }


def paid(invoice_id: int, sent: str | None, on: str | None, **columns) -> dict:
    return invoice(
        invoice_id, **{"status": "COBRADA TOTAL", "sent": sent, "paid": on, **columns}
    )


def change(
    change_id: int,
    committed: str,
    row: dict,
    operation: str = "U",
    received: str | None = None,
) -> dict:
    timestamps = {"committed_ts": committed, "received_ts": received or committed}
    return {"change_id": change_id, **timestamps, "operation": operation, **row}


def make_delete_change(
    change_id: int, committed: str, invoice_id: int, received: str | None = None
) -> dict:
    return change(change_id, committed, {"id": invoice_id}, "D", received)


def make_tags(invoice_id: int | None, *names: str | None) -> list[dict]:
    return [{"id": invoice_id, "tag": name} for name in names]


def service(service_id: int, **columns) -> dict:
    client = {"client_id": 100 + service_id, "first_name": "Ana", "surname": "Paz"}
    defaults = {"service_type": "APOYO", "state": 1, "activated": "2025-01-10"}
    return {"service_id": service_id, **client, **defaults, **columns}


def assignment(
    service_id: int | None, start: str | None, end: str | None = None
) -> dict:
    return {"service_id": service_id, "start_date": start, "end_date": end}


def write_rows(path: Path, view: View, rows: Iterable[dict]) -> None:
    """Write the rows to one Parquet file with the view's schema. Dates and amounts may be given as strings."""

    def parse_value(row: dict, field: schemas.Field) -> object:
        value = row.get(field.name)
        parser = _TEXT_PARSERS.get(field.data_type)
        return parser(str(value)) if parser and value is not None else value

    records = [
        {field.source_name: parse_value(row, field) for field in view.fields}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(view.schema)), path)


def write_dataset(folder: Path, **rows_by_view: Iterable[dict]) -> str:
    """Write every view as Parquet. By default there are two payers and one service; the other views are empty."""
    payers = [{"os_id": 1, "payer": "Norte"}, {"os_id": 2, "payer": "Sur"}]
    for name, view_rows in {
        **dict.fromkeys(VIEWS, ()),
        "payers": payers,
        "services": [service(1)],
        **rows_by_view,
    }.items():
        write_rows(folder / f"{VIEWS[name].name}.parquet", VIEWS[name], view_rows)
    return str(folder)
