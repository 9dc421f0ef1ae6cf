"""Ordered size classes for areas.

The first class is ``[0, e1]`` and every later class is ``(low, high]``, the last
one open above. Negative and missing areas have no class. Classes are carried as
an integer id (1-based, giving the report order) and a label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SizeScheme:
    """Upper edges of every class but the last, and one label per class."""

    upper_edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.upper_edges) + 1:
            raise ValueError("a size scheme needs one label more than upper edges")

    @property
    def size(self) -> int:
        return len(self.labels)

    def class_id(self, area: Column) -> Column:
        """Class id of an area, null for a missing or negative area."""
        out = F.when(area.isNull() | (area < 0), F.lit(None).cast("int"))
        for i, edge in enumerate(self.upper_edges, start=1):
            out = out.when(area <= F.lit(float(edge)), F.lit(i))
        return out.otherwise(F.lit(self.size))

    def label(self, class_id: Column) -> Column:
        """Label of a class id."""
        return F.try_element_at(F.array(*[F.lit(x) for x in self.labels]), class_id)

    def ids(self) -> list[int]:
        return list(range(1, self.size + 1))


# Farm holdings, nine classes by cultivated hectares.
HOLDING_SIZES = SizeScheme(
    upper_edges=(10, 100, 200, 300, 500, 1000, 1250, 2500),
    labels=(
        "Hasta 10 hectáreas",
        "11 a 100 hectáreas",
        "101 a 200 hectáreas",
        "201 a 300 hectáreas",
        "301 a 500 hectáreas",
        "501 a 1000 hectáreas",
        "1001 a 1250 hectáreas",
        "1250 a 2500 hectáreas",
        "más de 2500 hectáreas",
    ),
)

# Land owners, eight classes by an owner's total hectares.
OWNER_SIZES = SizeScheme(
    upper_edges=(10, 100, 200, 500, 1000, 2500, 5000),
    labels=(
        "Hasta 10 hectáreas",
        "11 a 100 hectáreas",
        "101 a 200 hectáreas",
        "201 a 500 hectáreas",
        "501 a 1000 hectáreas",
        "1001 a 2500 hectáreas",
        "2501 a 4999 hectáreas",
        "más de 5000 hectáreas",
    ),
)
