"""Dataset shapes and history targets.

A *shape* says how the fields of a snapshot record are laid out: label dimensions first, then the
year, then one measure.  A *target* says which staged rows of a shape go into one type-2 history,
which columns form its business key and how the measure is typed.  One shape can feed several
targets (father-age files feed both the average-age and the father-count history).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions import rescale_decimal, trim_spaces

# The pseudo age group whose rows carry a mean age instead of a count.
AVERAGE_AGE_LABEL = "Average age"

# Timestamp type of all validity and load columns.
TS = "timestamp_ntz"


@dataclass(frozen=True)
class Shape:
    """Field layout of one kind of snapshot file."""

    name: str
    labels: tuple[str, ...]
    label_limits: tuple[int, ...]
    measure: str
    measure_type: str
    year_digits: int = 4
    count_digits: int | None = None

    @property
    def n_fields(self) -> int:
        return len(self.labels) + 2

    @property
    def year_index(self) -> int:
        return len(self.labels)

    @property
    def measure_index(self) -> int:
        return len(self.labels) + 1


INCIDENCE = Shape(
    name="incidence",
    labels=("diagnosis_icd10", "sex", "age_group"),
    label_limits=(255, 100, 100),
    measure="incidence_of_psychiatric_disorders",
    measure_type="bigint",
    count_digits=10,
)

FATHER_AGE = Shape(
    name="father_age",
    labels=("educational_level", "age"),
    label_limits=(255, 100),
    measure="fathers_age",
    measure_type="decimal(10,1)",
)

SHAPES = {s.name: s for s in (INCIDENCE, FATHER_AGE)}


@dataclass(frozen=True)
class Target:
    """One type-2 history fed by the staged rows of a shape."""

    name: str
    shape: Shape
    key_labels: tuple[str, ...]
    measure: str
    measure_type: str
    route: Callable[[], Column] = field(default=lambda: F.lit(True))
    measure_expr: Callable[[Column], Column] = field(default=lambda c: c)

    @property
    def key_columns(self) -> list[str]:
        return ["source_id", "year", *self.key_labels]

    @property
    def history_columns(self) -> list[str]:
        return [
            *self.key_columns,
            self.measure,
            "valid_from",
            "valid_to",
            "is_current",
            "record_hash",
            "extract_id",
            "loaded_ts",
        ]

    def empty_history(self, spark):
        schema = ", ".join(
            [
                "source_id string",
                "year int",
                *[f"{c} string" for c in self.key_labels],
                f"{self.measure} {self.measure_type}",
                f"valid_from {TS}",
                f"valid_to {TS}",
                "is_current boolean",
                "record_hash string",
                "extract_id bigint",
                f"loaded_ts {TS}",
            ]
        )
        return spark.createDataFrame([], schema)


INCIDENCE_TARGET = Target(
    name="incidence",
    shape=INCIDENCE,
    key_labels=("diagnosis_icd10", "sex", "age_group"),
    measure="incidence_count",
    measure_type="bigint",
)

AVERAGE_AGE_TARGET = Target(
    name="average_age",
    shape=FATHER_AGE,
    key_labels=("educational_level",),
    measure="avg_father_age",
    measure_type="decimal(10,1)",
    route=lambda: trim_spaces("age") == AVERAGE_AGE_LABEL,
)

FATHER_COUNTS_TARGET = Target(
    name="father_counts",
    shape=FATHER_AGE,
    key_labels=("educational_level", "age"),
    measure="father_count",
    measure_type="bigint",
    route=lambda: F.col("age").isNotNull() & (trim_spaces("age") != AVERAGE_AGE_LABEL),
    measure_expr=rescale_decimal,
)

TARGETS = {t.name: t for t in (INCIDENCE_TARGET, AVERAGE_AGE_TARGET, FATHER_COUNTS_TARGET)}

# Targets fed by each shape, in the order a run merges them.
SHAPE_TARGETS = {
    "incidence": (INCIDENCE_TARGET,),
    "father_age": (AVERAGE_AGE_TARGET, FATHER_COUNTS_TARGET),
}
