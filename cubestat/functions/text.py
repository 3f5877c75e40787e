"""Text splitting rules shared by the feature and model jobs.

The tokenizer is stated once as a SQL expression so the same rule runs in a
DataFrame job (``tokenize``) and inside a saved ML pipeline
(``tokenizer_stage``, a ``SQLTransformer``), which keeps a reloaded model's
tokens identical to the fitting job's.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens_sql(text: str = "text") -> str:
    """Lower-case, drop trailing whitespace, split at every single whitespace
    character (leading and inner empty tokens stay); empty text gives []."""
    t = f"regexp_replace(lower({text}), '\\\\s+$', '')"
    return (f"CASE WHEN {text} IS NULL THEN NULL WHEN {t} = '' THEN CAST(array() AS array<string>) "
            f"ELSE split({t}, '\\\\s', -1) END")


def tokenize(text: str = "text") -> Column:
    """Tokens of a text column (see :func:`tokens_sql`)."""
    return F.expr(tokens_sql(text))


def tokenizer_stage(text: str = "text", out: str = "tokens") -> SQLTransformer:
    """A pipeline stage adding ``out`` = tokens of ``text``."""
    return SQLTransformer(statement=f"SELECT *, {tokens_sql(text)} AS {out} FROM __THIS__")
