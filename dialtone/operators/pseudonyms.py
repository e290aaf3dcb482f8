"""Tables without names and phone numbers, on which usage reports stay the same."""

from __future__ import annotations

import base64
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WITHHELD = "withheld"


def pseudonym(number: Column, secret: str) -> Column:
    """20 letters, digits, ``-`` or ``_`` that depend only on the number and the secret.

    They are 120 bits of a keyed hash, so equal numbers stay equal, and nobody without the
    secret can find a number by trying them all.  A Python function computes them because a
    secret inside an SQL expression would show up in plans and event logs."""
    key = secret.encode()
    if not key:
        raise ValueError("the secret is empty")

    def keyed(numbers):
        known = {n: base64.urlsafe_b64encode(hmac.digest(key, n.encode(), "sha256")[:15]).decode()
                 for n in numbers.dropna().unique()}
        return numbers.map(known).astype(object).where(numbers.notna(), None)

    keyed.__annotations__ = {"numbers": pd.Series, "return": pd.Series}
    return F.pandas_udf(keyed, "string")(number)


def pseudonymise(tables: dict[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """The five core tables with pseudonyms for phone numbers, no names or descriptions, and
    years for dates of birth.  Ids and all else stay, and so does every row."""
    return dict(
        tables,
        customers=tables["customers"].withColumns({
            "first_name": F.lit(WITHHELD), "last_name": F.lit(WITHHELD),
            "date_of_birth": F.trunc("date_of_birth", "year")}),
        contracts=tables["contracts"].withColumns({
            "phone_number": pseudonym(F.col("phone_number"), secret),
            "contract_description": F.lit(None).cast("string")}),
        calls=tables["calls"].withColumn("called_phone", pseudonym(F.col("called_phone"), secret)))
