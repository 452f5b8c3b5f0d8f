"""City-specific configuration."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path


@dataclass(frozen=True)
class City:
    """Settings for filtering state-wide sources to a single city.

    postcodes: inclusive range that distinguishes the city's suburbs from same-named suburbs elsewhere.
    aliases: mapping from suburb names in the sheets to their spelling in the suburb list.
    area_qualifier: state suffix that the statistical geography adds to ambiguous names.
    expected_suburbs: expected row count of the suburb dimension; a mismatch raises a warning.
    """

    postcodes: tuple[int, int] = (4000, 4179)
    aliases: Mapping[str, str] = field(
        default_factory=lambda: {"Wirrabel": "Wirrabel City"}
    )
    area_qualifier: str = "(Qld)"
    expected_suburbs: int = 155

    @classmethod
    def from_file(cls, path: str) -> City:
        """Load settings from a JSON file, using defaults for omitted keys."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))


DEFAULT_CITY = City()
