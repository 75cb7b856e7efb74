"""Date steps that show each invoice's parsed and derived dates alongside the raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions import rules
from duebook.functions.dates import DateField, timestamp_ntz_literal
from duebook.operators.invoices import with_age, with_dates
from duebook.settings import STANDARD, Settings
from duebook.sources.views import Source, open_views


def date_parse_lenient(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the sent and payment dates as the collections report does, ignoring trailing text."""
    invoices = with_dates(open_views(spark, source).invoices, "sent_date", "paid_date")
    return invoices.select("id", "sent", "sent_date", "paid", "paid_date")


def date_parse_strict(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Parse the issue date as the aging reports do, returning null unless the entire value is a valid date."""
    return with_age(open_views(spark, source).invoices, settings).select(
        "id", "issued", "issue_date"
    )


def date_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the issue year that each invoice is reported under."""
    invoices = with_dates(open_views(spark, source).invoices, "issue_date")
    return invoices.select("id", "issued", F.year("issue_date").alias("issue_year"))


def date_add_days(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return each invoice's payment deadline, the last day on which a payment is on time."""
    invoices = with_dates(open_views(spark, source).invoices, "sent_date")
    return invoices.select(
        "id",
        "sent_date",
        rules.payment_deadline("sent_date", settings).alias("deadline"),
    )


def date_as_of(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return each invoice's age and the as-of timestamp used for all ages in the run."""
    invoices = with_age(open_views(spark, source).invoices, settings)
    return invoices.select(
        "id",
        "issue_date",
        timestamp_ntz_literal(settings.as_of).alias("as_of"),
        "age_days",
    )


def date_age_days(
    spark: SparkSession, source: Source, settings: Settings = STANDARD
) -> DataFrame:
    """Return the age in whole 24-hour days of each invoice in the typed view, where the issue date is a timestamp."""
    return with_age(open_views(spark, source).typed_invoices, settings).select(
        "id", "issued", "age_days"
    )


def date_drop_time(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the time from the typed view's three date columns according to their types, as the collections report does."""
    invoices = open_views(spark, source).typed_invoices
    date_columns = (
        DateField.of(invoices, name).without_time().alias(name)
        for name in ("issued", "sent", "paid")
    )
    return invoices.select("id", *date_columns)
