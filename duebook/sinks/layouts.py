"""Report layouts: the title, column order and display headers of each report."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.settings import Settings


@dataclass(frozen=True)
class ReportLayout:
    """An ordered mapping of report columns to display headers. A None header uses ``Settings.annotation_header``."""

    name: str
    title: str
    columns: Mapping[str, str | None]

    def headers(self, settings: Settings) -> list[str]:
        return [
            header or settings.annotation_header for header in self.columns.values()
        ]

    def apply(self, report_df: DataFrame, settings: Settings) -> DataFrame:
        """Select the columns and rename them to their headers. Apply this last, as headers contain dots and spaces."""
        return report_df.select(*self.columns).toDF(*self.headers(settings))


# The titles and headers that the accountants expect for the four reports.
OVERDUE = ReportLayout(
    "overdue_invoices",
    "Alertas",
    {
        "invoice_no": "ID_Factura",
        "amount": "Importe",
        "issue_date": "Fecha de fact.",
        "sent_date": "Fecha envío OS",
        "age_days": "Días desde fecha de fact.",
        "status": "Estado",
        "period": "Periodo",
        "payer": "OS",
        "client": "Alumno",
        "annotation": None,
        "notes": "Observaciones",
        "tag": "Etiqueta",
    },
)

PENDING = ReportLayout(
    "pending_invoices",
    "Alertas (todas)",
    {
        column: header
        for column, header in OVERDUE.columns.items()
        if column != "annotation"
    },
)

COLLECTED = ReportLayout(
    "collected_on_time",
    "Cobradas dentro de los 60 días",
    {
        "invoice_no": "ID_Factura",
        "amount": "Importe",
        "issue_date": "Fecha de fact.",
        "sent_date": "Fecha envío OS",
        "paid_date": "Fecha de cobro",
        "status": "Estado",
        "period": "Periodo",
        "payer": "OS",
        "client": "Alumno",
        "annotation": None,
        "notes": "Observaciones",
        "tag": "Etiqueta",
    },
)

UNSTAFFED = ReportLayout(
    "unstaffed_services",
    "Prestaciones sin PA > 60 días",
    {
        "service_id": "PRESTACION ID",
        "client": "ALUMNO",
        "last_end_date": "FEC. DE ÚLTIMA BAJA",
        "gap_days": "DÍAS SIN PA",
    },
)

LAYOUTS = {layout.name: layout for layout in (OVERDUE, PENDING, COLLECTED, UNSTAFFED)}
