"""Chi-square p-values as Column expressions.

The p-value of a chi-square statistic ``x`` with ``k`` degrees of freedom is
the regularised upper incomplete gamma function ``Q(k / 2, x / 2)``.  Spark
ships Apache Commons Math, so the value is computed JVM-side through
``reflect`` without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x) for a > 0 and x >= 0."""
    return F.reflect(F.lit("org.apache.commons.math3.special.Gamma"),
                     F.lit("regularizedGammaQ"),
                     a.cast("double"), x.cast("double")).cast("double")


def chisq_p_value(statistic: Column, dof: Column) -> Column:
    """Upper-tail probability of the chi-square distribution; 1.0 when the
    test has no degrees of freedom, NULL when the statistic is undefined."""
    return (F.when(dof <= 0, F.lit(1.0))
             .when(statistic.isNull() | dof.isNull(), F.lit(None).cast("double"))
             .otherwise(regularized_gamma_q(dof.cast("double") / 2.0, statistic / 2.0)))
