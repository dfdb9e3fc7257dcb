"""Study parameters: target drugs, unit tables, plausible ranges and flagged terms.

The defaults describe the GLP-1 receptor agonist study the library was built for; every
operator takes a spec so another study only changes this object.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CohortSpec:
    # Target drug names, compared after trimming spaces and upper-casing.
    targets: tuple[str, ...] = ("OZEMPIC", "TRULICITY", "MOUNJARO")
    # Age unit -> (operation, factor) giving years.
    age_units: tuple[tuple[str, str, float], ...] = (
        ("YR", "*", 1.0),
        ("MON", "/", 12.0),
        ("WK", "/", 52.0),
        ("DY", "/", 365.0),
        ("DEC", "*", 10.0),
    )
    # Weight unit -> (operation, factor) giving kilograms.
    weight_units: tuple[tuple[str, str, float], ...] = (
        ("KG", "*", 1.0),
        ("LB", "*", 0.453592),
        ("LBS", "*", 0.453592),
    )
    # Dose unit -> (operation, factor) giving milligrams.
    dose_units: tuple[tuple[str, str, float], ...] = (
        ("MG", "*", 1.0),
        ("G", "*", 1000.0),
        ("MCG", "/", 1000.0),
        ("UG", "/", 1000.0),
    )
    # Inclusive plausible dose range in mg per target drug.
    dose_ranges: tuple[tuple[str, float, float], ...] = (
        ("OZEMPIC", 0.25, 2.0),
        ("TRULICITY", 0.75, 4.5),
        ("MOUNJARO", 2.5, 15.0),
    )
    age_range: tuple[float, float] = (0.0, 120.0)
    weight_range: tuple[float, float] = (20.0, 300.0)
    sexes: tuple[str, ...] = ("M", "F")
    # Reaction terms turned into 0/1 cohort columns: (term, column name).
    flagged_terms: tuple[tuple[str, str], ...] = field(
        default=(
            ("NAUSEA", "nausea_binary"),
            ("VOMITING", "vomiting_binary"),
            ("DIARRHOEA", "diarrhoea_binary"),
        )
    )
    suspect_role: str = "PS"


DEFAULT_SPEC = CohortSpec()
