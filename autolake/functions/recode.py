"""Value domains and recoding maps of the client, prospect and result columns.

Recoding is a lookup in a literal map: values outside the map become NULL, which is what the
cleaning and the scorers need (an unmapped spelling must not pass through unchanged).
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Client cleaning: raw sex spellings -> F (female) or H (male).
SEX_CLEANING = {
    "F": "F", "Femme": "F", "Féminin": "F",
    "M": "H", "Homme": "H", "Masculin": "H",
}

# Client cleaning: raw family-status spellings -> the four canonical statuses.
FAMILY_STATUS_CLEANING = {
    "En Couple": "En Couple", "Marié(e)": "En Couple",
    "Seul": "Seul(e)", "Seule": "Seul(e)",
    "Divorcée": "Divorcé(e)",
    "Célibataire": "Célibataire",
}

# Scoring: the sex codes a model input accepts.
SEX_SCORING = {"F": "F", "M": "H", "H": "H"}

# Canonical family statuses accepted by the model.
FAMILY_STATUSES = ("En Couple", "Célibataire", "Seul(e)", "Divorcé(e)")

# Vehicle categories predicted by the model.
CATEGORIES = ("Familiale", "Citadine", "Berline de Luxe")

# Sentinels the cleaning drops per column.
SEX_SENTINELS = ("N/D", "?")
STATUS_SENTINELS = ("N/D", "?")
SECOND_CAR_SENTINELS = ("?",)


def recode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Exact-match lookup; unmapped values and NULL give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, c)


def keep_in_domain(c: Column | str, levels) -> Column:
    """The value when it is one of ``levels``, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(list(levels)), c)


def is_sentinel(c: Column | str, values) -> Column:
    """True when the value is one of ``values``; NULL stays NULL-safe false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isin(list(values)), F.lit(False))
