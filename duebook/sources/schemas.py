"""Schema definitions and schema validation for the source views."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from duebook.sources.conversion import Conversion, is_lossless_cast

LOSSY_CAST_MESSAGE = "has a value that would change in its declared type"


class SourceError(Exception):
    """Raised when a view is missing, unreachable or doesn't match its declared schema."""


@dataclass(frozen=True)
class Field:
    """A source column's name in the source, name in this library and declared type.

    ``any_date`` marks a date column that may be a string, a date or a timestamp, depending on the source.
    """

    source_name: str
    name: str
    data_type: DataType
    any_date: bool = False

    def type_for(self, source_type: DataType, strict: bool = False) -> DataType | None:
        """Return the type to read a ``source_type`` column as, or None if it is incompatible with this field.

        Unless ``strict``, numeric fields accept any numeric type, and ``CODE`` fields also accept booleans.
        """
        both_numeric = isinstance(source_type, NumericType) and isinstance(
            self.data_type, NumericType
        )
        if not strict and (
            both_numeric or (source_type, self.data_type) == (BooleanType(), CODE)
        ):
            return self.data_type
        is_text = isinstance(source_type, (StringType, VarcharType, CharType))
        is_timestamp = isinstance(source_type, (TimestampType, TimestampNTZType))
        is_date = isinstance(source_type, DateType)
        scale = (
            source_type.scale
            if isinstance(source_type, DecimalType)
            else 0 if isinstance(source_type, IntegralType) else None
        )
        is_compatible = {
            TEXT: is_text,
            TIMESTAMP: is_timestamp,
            DATE: is_date or is_timestamp,
            KEY: scale == 0,
            CODE: scale == 0,
            AMOUNT: scale is not None and scale <= AMOUNT.scale,
        }
        allowed_types = (TEXT, TIMESTAMP, DATE) if self.any_date else (self.data_type,)
        return next(
            (data_type for data_type in allowed_types if is_compatible[data_type]), None
        )


@dataclass(frozen=True)
class View:
    """A source view definition. The first field is its primary key, or a foreign key to its parent rows."""

    name: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.source_name, field.data_type) for field in self.fields]
        )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def conversions(self, df: DataFrame) -> dict[str, Conversion]:
        """Return a checked cast for each column whose plain cast could be lossy, keyed by source name."""
        fields_by_name = {field.source_name: field for field in self.fields}
        column_field_pairs = (
            (column, fields_by_name.get(column.name.lower())) for column in df.schema
        )
        return {
            field.source_name: Conversion.of(
                F.col(column.name), column.dataType, field.data_type
            )
            for column, field in column_field_pairs
            if field
            and field.type_for(column.dataType)
            and not is_lossless_cast(column.dataType, field.data_type)
        }

    def conform(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Select and cast the declared columns, using their lowercase source names.

        All schema mismatches are reported at once. A value that can't be cast losslessly raises an error when read.
        """
        columns_by_name = {column.name.lower(): column for column in df.schema}
        select_exprs = []
        mismatches = []
        conversions = self.conversions(df)
        for field in self.fields:
            column = columns_by_name.get(field.source_name)
            if column is None:
                mismatches.append(f"column {field.source_name} is missing")
            elif (data_type := field.type_for(column.dataType, strict)) is None:
                expected = field.data_type.simpleString()
                actual = column.dataType.simpleString()
                mismatches.append(
                    f"column {field.source_name} is {actual}, not {expected}"
                )
            elif (column.name, column.dataType) == (field.source_name, data_type):
                select_exprs.append(F.col(field.source_name))
            elif conversion := conversions.get(field.source_name):
                error = F.raise_error(
                    f"view {self.name}: column {field.source_name} {LOSSY_CAST_MESSAGE}"
                )
                select_exprs.append(
                    F.when(conversion.refused, error)
                    .otherwise(conversion.value)
                    .alias(field.source_name)
                )
            else:
                select_exprs.append(
                    F.col(column.name).cast(data_type).alias(field.source_name)
                )
        if mismatches:
            raise SourceError(f"view {self.name}: {'; '.join(mismatches)}")
        return df.select(*select_exprs)

    def with_library_names(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.selectExpr(
            *(_renamed(field.source_name, field.name) for field in self.fields),
            *extra_columns,
        )

    def with_source_names(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.selectExpr(
            *(_renamed(field.name, field.source_name) for field in self.fields),
            *extra_columns,
        )


def _renamed(old_name: str, new_name: str) -> str:
    """Return a SQL rename expression, omitting a redundant alias, which can prevent scan reuse across plan branches."""
    return old_name if old_name == new_name else f"{old_name} AS {new_name}"


KEY = LongType()
CODE = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 2)


def _invoice_fields(
    issued_type: DataType, sent_type: DataType, paid_type: DataType
) -> tuple[Field, ...]:
    return (
        Field("id", "id", KEY),
        Field("nrocomprobante", "invoice_no", TEXT),
        Field("imptotal", "amount", AMOUNT),
        Field("cbtefch", "issued", issued_type, any_date=True),
        Field("fec_envio_os", "sent", sent_type, any_date=True),
        Field("cobro_fec", "paid", paid_type, any_date=True),
        Field("factura_cobro_descrip", "status", TEXT),
        Field("mes_anio", "period", TEXT),
        Field("os_id", "os_id", KEY),
        Field("prestacion_id", "service_id", KEY),
        Field("factura_obs", "notes", TEXT),
    )


INVOICES = View("v_comprobantes", _invoice_fields(TEXT, TEXT, TEXT))

TYPED_INVOICES = View("v_comprobantes_dt", _invoice_fields(TIMESTAMP, DATE, TIMESTAMP))

CHANGES = View(
    "comprobantes_cambios",
    (
        Field("cambio_id", "change_id", KEY),
        Field("cambio_ts", "committed_ts", TIMESTAMP),
        Field("recibido_ts", "received_ts", TIMESTAMP),
        Field("operacion", "operation", TEXT),
        *INVOICES.fields,
    ),
)

TAGS = View(
    "v_etiquetas_facturas",
    (Field("comprobante_id", "id", KEY), Field("etiqueta", "tag", TEXT)),
)

PAYERS = View("v_os", (Field("os_id", "os_id", KEY), Field("os_nombre", "payer", TEXT)))

SERVICES = View(
    "v_prestaciones",
    (
        Field("prestacion_id", "service_id", KEY),
        Field("prestacion_alumno", "client_id", KEY),
        Field("alumno_nombre", "first_name", TEXT),
        Field("alumno_apellido", "surname", TEXT),
        Field("prestipo_nombre_corto", "service_type", TEXT),
        Field("prestacion_pa", "assignee_id", KEY),
        Field("prestacion_estado", "state", CODE),
        Field("prestacion_fec_pase_activo", "activated", DATE),
    ),
)

ASSIGNMENTS = View(
    "v_asignaciones_pa",
    (
        Field("asignpa_prest", "service_id", KEY),
        Field("asignpa_fec1", "start_date", DATE),
        Field("asignpa_pa_fec_baja", "end_date", DATE),
    ),
)

WEEKLY_VIEWS = (INVOICES, TAGS, PAYERS, SERVICES, ASSIGNMENTS)

ALL_VIEWS = (*WEEKLY_VIEWS, TYPED_INVOICES, CHANGES)
