"""Client attributes derived from the birth number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age is measured in this year, and two-digit birth years up to the pivot are
# read as 20xx, the rest as 19xx.
AGE_REFERENCE_YEAR = 2025
AGE_CENTURY_PIVOT = 25


def client_age(birth_number: Column | str, reference_year: int = AGE_REFERENCE_YEAR,
               century_pivot: int = AGE_CENTURY_PIVOT) -> Column:
    """Age in ``reference_year`` from the first two digits of the birth number.

    The number is read as written, without leading zeros, so a lost leading
    zero is not repaired and the women's month offset plays no part. A null,
    negative or one-digit number gives 0.
    """
    bn = (F.col(birth_number) if isinstance(birth_number, str) else birth_number).cast("long")
    yy = F.substring(bn.cast("string"), 1, 2).cast("int")
    born = F.when(yy <= century_pivot, yy + 2000).otherwise(yy + 1900)
    return F.when(bn.isNull() | (bn < 10), F.lit(0)).otherwise(
        F.lit(reference_year) - born).cast("int")
