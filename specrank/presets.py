"""The catalogue's constants: shortlist terms and bounds, criteria and weights.

Everything the ranking needs to reproduce the original car shortlist lives
here as data, so other presets can be built by passing different values to
the same operators.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Name terms that exclude a car (case-sensitive substrings): three models
# and five body styles.
EXCLUDED_NAME_TERMS: tuple[str, ...] = (
    "Renault Thalia",
    "Dacia Logan",
    "Nissan Note",
    "Sedan",
    "Kombi",
    "Tourer",
    "Wagon",
    "Variant",
)

# Equality conditions of the shortlist: five seats, petrol engine.
EQUALS: tuple[tuple[str, object], ...] = (
    ("seats", 5),
    ("fuel", "benzynowy"),
)

# Numeric bounds of the shortlist as (column, operator, value), in the order
# the conditions are named in rejection reports.
BOUNDS: tuple[tuple[str, str, object], ...] = (
    ("doors", ">=", 5),
    ("cc", "<=", 1850),
    ("acc", "<", 12.0),
    ("trunk", ">=", 385),
    ("rating", ">=", 4),
    ("weight", "<=", 1400),
    ("hp", "<", 150),
    ("hp", ">", 80),
    ("year_from", ">=", 2008),
    ("year_from", "<=", 2013),
    ("rating_count", ">=", 5),
    ("fuel_reports_count", ">=", 5),
    ("length", ">=", 3850),
    ("length", "<=", 4500),
    ("vmax", ">=", 180),
)

# Columns that must hold a value.
NOT_NULL: tuple[str, ...] = ("fuel_avg", "trunk", "rating")

# Bucket values for percent ranks p <= 0.25, 0.25 < p <= 0.5,
# 0.5 < p < 0.75 and p >= 0.75.
STANDARD_BUCKETS: tuple[float, float, float, float] = (0.75, 1.0, 1.25, 1.5)
FLAT_BUCKETS: tuple[float, float, float, float] = (0.8, 0.9, 1.0, 1.1)
ZERO_FLOOR_BUCKETS: tuple[float, float, float, float] = (0.0, 1.0, 1.25, 1.5)

BUCKETS = {
    "standard": STANDARD_BUCKETS,
    "flat": FLAT_BUCKETS,
    "zero_floor": ZERO_FLOOR_BUCKETS,
}


@dataclass(frozen=True)
class Criterion:
    """One ranked column: direction of its percent rank and its bucket table."""

    column: str
    ascending: bool
    buckets: str

    @property
    def score_column(self) -> str:
        return f"{self.column}_s"


# The ten ranked criteria, in the order their score columns are added.
# Descending puts larger values first, so a smaller engine or an older car
# earns the higher bucket.
CRITERIA: tuple[Criterion, ...] = (
    Criterion("acc", False, "standard"),
    Criterion("cc", False, "standard"),
    Criterion("fuel_avg", False, "standard"),
    Criterion("fuel_reports_count", True, "flat"),
    Criterion("trunk", True, "zero_floor"),
    Criterion("rating", True, "standard"),
    Criterion("rating_count", True, "flat"),
    Criterion("weight", False, "standard"),
    Criterion("vmax", True, "standard"),
    Criterion("year_from", False, "standard"),
)



@dataclass(frozen=True)
class Term:
    """One addend of the score: ``weight`` times a criterion's score, and times
    the score of ``multiplier`` (a sample-size criterion) where one is given."""

    name: str
    column: str
    weight: float = 1.0
    multiplier: str | None = None


# The seven weighted terms, in the order they are added. vmax does not count.
SCORE_TERMS: tuple[Term, ...] = (
    Term("year_from_term", "year_from"),
    Term("weight_term", "weight"),
    Term("acc_term", "acc"),
    Term("cc_term", "cc"),
    Term("fuel_term", "fuel_avg", 3.0, "fuel_reports_count"),
    Term("trunk_term", "trunk"),
    Term("rating_term", "rating", 3.5, "rating_count"),
)

TOP_K = 100


@dataclass(frozen=True)
class Ranking:
    """All that a ranking asks for; the defaults are the catalogue's shortlist.

    Cars must pass every condition (a null fails), are scored against each
    other on ``criteria`` and ordered by the sum of ``terms``; a report shows
    the best ``top_k``.
    """

    excluded_names: tuple[str, ...] = EXCLUDED_NAME_TERMS
    equals: tuple[tuple[str, object], ...] = EQUALS
    bounds: tuple[tuple[str, str, object], ...] = BOUNDS
    not_null: tuple[str, ...] = NOT_NULL
    criteria: tuple[Criterion, ...] = CRITERIA
    terms: tuple[Term, ...] = SCORE_TERMS
    top_k: int = TOP_K


CATALOGUE_RANKING = Ranking()

# Roomy, frugal and recent diesels: newer cars score higher.
ROOMY_DIESELS = Ranking(
    excluded_names=(),
    equals=(("fuel", "diesel"),),
    bounds=(("seats", ">=", 5), ("rating_count", ">=", 5), ("fuel_reports_count", ">=", 5), ("trunk", ">=", 400)),
    not_null=("fuel_avg", "rating", "year_from"),
    criteria=tuple(replace(c, ascending=True) if c.column == "year_from" else c for c in CRITERIA),
    terms=(
        Term("fuel_term", "fuel_avg", 4.0, "fuel_reports_count"),
        Term("rating_term", "rating", 2.0, "rating_count"),
        Term("trunk_term", "trunk", 2.0),
        Term("year_from_term", "year_from"),
    ),
)

# --- catalogue page layout ------------------------------------------------

# Classes of the divs whose anchors are catalogue links: the brand list on
# the seed page, child rows of brand, model and generation pages, and
# engine boxes.
SEED_CONTAINER = "mark-list"
CHILD_CONTAINER = "car-selector-box-row"
ENGINE_CONTAINER = "engine-box"
LINK_CONTAINERS: tuple[str, ...] = (SEED_CONTAINER, CHILD_CONTAINER, ENGINE_CONTAINER)

# Path of a site's seed page.
SEED_PATH = "/dane-techniczne/"

# Spec page labels: (value key, label text, match mode, value shape).
SPEC_LABELS: tuple[tuple[str, str, str, str], ...] = (
    ("doors", "Liczba drzwi", "contains", "spec"),
    ("seats", "Liczba miejsc", "contains", "spec"),
    ("length", "Długość", "exact", "spec"),
    ("width", "Szerokość", "exact", "spec"),
    ("height", "Wysokość", "exact", "spec"),
    ("trunk", "Minimalna pojemność bagażnika", "contains", "spec"),
    ("years", "Produkowany", "exact", "spec"),
    ("cc", "Pojemność skokowa", "exact", "spec"),
    ("fuel", "Typ silnika", "exact", "plain"),
    ("hp", "Moc silnika", "exact", "spec"),
    ("vmax", "Prędkość maksymalna", "exact", "spec"),
    ("acc", "Przyspieszenie (od 0 do 100km/h)", "exact", "spec"),
    ("weight", "Minimalna masa własna pojazdu", "contains", "spec"),
)

# Fuel page labels: report count and average, first block petrol, second LPG.
FUEL_LABELS: tuple[tuple[str, str, str, str], ...] = (
    ("reports", "Liczba raportów:", "contains", "report"),
    ("average", "Średnia z powyższych", "contains", "report"),
)

# Rating page: the average rating badge and the heading with the count.
RATING_LABELS: tuple[tuple[str, str, str, str], ...] = (
    ("rating", "Średnia ocena", "contains", "badge"),
)
RATING_HEADING: tuple[str, str] = ("h2", "ocen tego auta")

# Spec page title element.
TITLE: tuple[str, str] = ("h1", "site-title")

# Unit removed from each spec text before it is parsed.
SPEC_UNITS: dict[str, str] = {
    "length": "mm",
    "width": "mm",
    "height": "mm",
    "trunk": "l",
    "cc": "cm3",
    "weight": "kg",
    "vmax": "km/h",
    "acc": "s",
}
