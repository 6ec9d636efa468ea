"""Column expressions shared by the jobs; all run inside Spark's generated code (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phone model classes, tested in this order on the model text with blanks removed;
# the first rule whose substrings occur wins, anything else is "Others".
PHONE_MODEL_RULES = [
    (("iPhone6+", "iPhone6S+"), "iPhone6+"),
    (("iPhone6",), "iPhone6"),
    (("iPhone5",), "iPhone5"),
    (("iPhone8",), "iPhone8"),
    (("iPhone9",), "iPhone9"),
    (("iPhoneX", "iPhone10"), "iPhoneX"),
]
PHONE_MODEL_OTHER = "Others"

# text accepted as a number: optional sign, digits with optional fraction, optional exponent,
# or inf / infinity / nan words; surrounding blanks allowed
NUMBER_TEXT = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|inf|infinity|nan)\s*$"


def phone_model(phone_info: Column) -> Column:
    """Model class of a free-text phone description (text before the first ';', blanks removed)."""
    model = F.regexp_replace(F.substring_index(phone_info, ";", 1), " ", "")
    expr = None
    for needles, label in PHONE_MODEL_RULES:
        cond = None
        for needle in needles:
            c = model.contains(needle)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(phone_info.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(PHONE_MODEL_OTHER)))


def nan_to_null(c: Column) -> Column:
    """NaN and infinities become NULL (missing), other values unchanged."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL or the result is not finite."""
    return nan_to_null(F.try_divide(num.cast("double"), den.cast("double")))


def parse_number(text: Column) -> Column:
    """Parse typed-in numeric text (blanks, '63', '63.0', 'inf'); NULL when it is not a number."""
    t = F.trim(text.cast("string"))
    return F.when(F.lower(t).rlike(NUMBER_TEXT), t.try_cast("double"))


def md5_prefix_int(c: Column, hex_digits: int = 8) -> Column:
    """Integer value of the first ``hex_digits`` hex digits of md5(c)."""
    return F.conv(F.substring(F.md5(c.cast("string")), 1, hex_digits), 16, 10).cast("bigint")


def flatten_struct(df, column: str, keys=None):
    """Replace a struct or map column by ``<column>.<field>`` columns.

    A struct gives one column per field.  A map gives one per key of ``keys``, or per key found in the
    data when none are named.  Rows whose value is null give nulls.
    """
    field_type = df.schema[column].dataType
    if keys is not None:
        names = list(keys)
    elif field_type.typeName() == "struct":
        names = field_type.names
    else:
        found = df.select(F.explode(F.map_keys(F.col(column))).alias("k")).distinct()
        names = sorted(r["k"] for r in found.collect())
    rest = [F.col(c) for c in df.columns if c != column]
    return df.select(*rest, *[F.col(column)[n].alias(f"{column}.{n}") for n in names])


def histogram(df, value: str, width: float, keys=()):
    """Rows per group of ``keys`` and bin of ``value``: bin_start = width * floor(value / width)."""
    bin_start = (F.lit(width) * F.floor(F.col(value) / F.lit(width))).cast("double")
    return (df.where(F.col(value).isNotNull()).groupBy(*keys, bin_start.alias("bin_start"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("n")))
