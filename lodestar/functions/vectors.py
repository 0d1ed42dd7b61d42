"""Feature-vector arithmetic and rendering over fixed-length numeric columns.

Feature vectors are short (eight or nine values), so sums over coordinates are
unrolled into plain arithmetic that whole-stage code generation compiles, rather
than higher-order array functions that fall back to interpretation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Coordinates = Sequence[Column | float]


def _col(x: Column | float) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def squared_distance(point: Coordinates, centre: Coordinates) -> Column:
    """Squared Euclidean distance: the sum of (x_i - c_i)^2, with no square root."""
    if len(point) != len(centre):
        raise ValueError(f"point has {len(point)} coordinates, centre has {len(centre)}")
    terms = [(_col(x) - _col(c)) * (_col(x) - _col(c)) for x, c in zip(point, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def vector_text(values: Sequence[Column], force_dense: bool = False) -> Column:
    """Text of a numeric vector, as a report shows it.

    The vector is written sparse when 1.5 * (nonzeros + 1) < size, which is how an
    assembled ML vector is stored, else dense:

    * dense: ``[v0,v1,...]``
    * sparse: ``(size,[i,...],[v,...])`` with the non-zero indices ascending.

    Values use the shortest text that reads back to the same double, switching to
    ``d.dddEn`` at magnitudes of 10^7 and above or below 10^-3 (``2.5E7``).
    """
    size = len(values)
    texts = [v.cast("string") for v in values]
    dense = F.concat(F.lit("["), F.concat_ws(",", *texts), F.lit("]"))
    if force_dense:
        return dense
    nonzero = [v != F.lit(0.0) for v in values]
    count = None
    for nz in nonzero:
        term = F.when(nz, F.lit(1)).otherwise(F.lit(0))
        count = term if count is None else count + term
    indices = F.concat_ws(",", *[F.when(nz, F.lit(str(i))) for i, nz in enumerate(nonzero)])
    kept = F.concat_ws(",", *[F.when(nz, t) for nz, t in zip(nonzero, texts)])
    sparse = F.concat(F.lit(f"({size},["), indices, F.lit("],["), kept, F.lit("])"))
    return F.when(F.lit(1.5) * (count + F.lit(1)) < F.lit(float(size)), sparse).otherwise(dense)
