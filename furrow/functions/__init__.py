"""Column expressions and distributed building blocks shared by the operators."""

from furrow.functions.expressions import (
    finite_or_null,
    signed_ratio,
    trim_spaces,
)
from furrow.functions.quantiles import exact_quantiles
from furrow.functions.sequence import with_sequence

__all__ = ["finite_or_null", "signed_ratio", "trim_spaces", "exact_quantiles", "with_sequence"]
