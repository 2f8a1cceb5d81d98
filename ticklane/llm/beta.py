"""Quantiles of the beta distribution, from built-in functions alone.

A posterior that rests on a few pages is far too skewed for a normal approximation. Its log odds
always have one peak, though, so their density is summed over cells that widen away from that peak.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklane.functions.columns import let

# The cells on either side of the peak reach as far as the tail of the least shape does.
_N_CELLS = 125
_STEP = 0.1
_MIN_SHAPE = 1e-4


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """The value that a beta variable stays below with that probability, to within 0.005."""
    alpha, beta = (F.greatest(shape, F.lit(_MIN_SHAPE)) for shape in (alpha, beta))
    total = alpha + beta
    scale = F.least(F.sqrt(1 / alpha + 1 / beta), F.lit(1.0))

    def from_peak(position: Column) -> Column:
        return scale * F.sinh(position * _STEP)

    def mass(cell: Column) -> Column:
        shape = F.when(cell < 0, alpha).otherwise(beta)
        distance = F.abs(from_peak(cell + 0.5))
        log_density = -shape * distance - total * F.log1p(
            shape / total * F.expm1(-distance)
        )
        return F.coalesce(F.exp(log_density), F.lit(0.0)) * F.cosh((cell + 0.5) * _STEP)

    masses = F.transform(F.sequence(F.lit(-_N_CELLS), F.lit(_N_CELLS - 1)), mass)
    position = (
        let(masses, lambda cells: _quantile_position(cells, probability)) - _N_CELLS
    )
    return alpha / (alpha + beta * F.exp(-from_peak(position)))


def _quantile_position(masses: Column, share: float) -> Column:
    """How many of the first cells hold that share of all mass. The last one counts in part."""

    def take(state: Column, mass: Column) -> Column:
        wanted = state["wanted"]
        part = (
            F.when(wanted <= 0, 0.0).when(wanted >= mass, 1.0).otherwise(wanted / mass)
        )
        return F.struct(
            (wanted - mass).alias("wanted"), (state["cells"] + part).alias("cells")
        )

    total = F.aggregate(masses, F.lit(0.0), lambda so_far, mass: so_far + mass)
    start = F.struct((share * total).alias("wanted"), F.lit(0.0).alias("cells"))
    return F.aggregate(masses, start, take)["cells"]
