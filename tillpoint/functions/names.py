"""Column-name normalisation for point-of-sale CSV headers."""

from __future__ import annotations

# The amount header normalises to purchase_amount_usd; the typed table calls it purchase_amount.
DEFAULT_RENAMES = {"purchase_amount_usd": "purchase_amount"}


def normalize_name(name: str) -> str:
    """Trim, lower-case, spaces to underscores, parentheses removed: ``" Purchase Amount (USD) "`` → ``purchase_amount_usd``."""
    return name.strip().lower().replace(" ", "_").replace("(", "").replace(")", "")


def normalized_names(names: list[str], renames: dict[str, str] | None = None) -> list[str]:
    """Normalised names in order, with the given renames applied afterwards."""
    renames = DEFAULT_RENAMES if renames is None else renames
    out = []
    for n in names:
        clean = normalize_name(n)
        out.append(renames.get(clean, clean))
    return out
