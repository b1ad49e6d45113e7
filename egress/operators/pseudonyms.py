"""Project-specific pseudonyms in place of person identifiers."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from egress.session import ship_package

MIN_SECRET_BYTES = 16


def _pseudonyms(secret: bytes, project: str) -> Callable[[pd.Series], pd.Series]:
    def of(keys: pd.Series) -> pd.Series:
        keyed = hmac.new(secret, project.encode() + b"\0", hashlib.sha256)
        codes, distinct = keys.factorize()
        refs = []
        for key in distinct:
            mac = keyed.copy()
            mac.update(key.encode())
            refs.append(mac.hexdigest())
        return pd.Series([refs[c] if c >= 0 else None for c in codes], dtype=object)

    return of


def pseudonymise(df: DataFrame, key: str, into: str, secret: bytes, project: str) -> DataFrame:
    """Replace column ``key`` by the text column ``into``, in the same place, and put the rows in a new order.

    A pseudonym is the HMAC-SHA256 of project and key under ``secret``: equal keys
    get equal ones, and nobody can test a guessed key without the secret. Two
    projects never share one, even with the same secret. Null stays null.

    The secret travels inside a Python function. As an argument of a SQL function it
    would be part of the query plan, which Spark writes to its logs.

    Rows are sorted by their own values, pseudonym first. In the order of the
    source, the tenth row would still be the tenth person.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(f"the secret of project {project} is shorter than {MIN_SECRET_BYTES} bytes and could be guessed")
    ship_package(df.sparkSession)
    pseudonym = F.pandas_udf(_pseudonyms(secret, project), "string")
    columns = [pseudonym(F.col(c).cast("string")).alias(into) if c == key else F.col(f"`{c}`") for c in df.columns]
    return df.select(*columns).orderBy(into, *[f"`{c}`" for c in df.columns if c != key])
