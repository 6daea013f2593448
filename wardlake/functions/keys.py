"""Hash-derived identifiers."""

from wardlake.functions.sql import literal

KEY_PREFIX = "P-"
KEY_DIGITS = 12


def digest(*parts: str) -> str:
    """Return the SHA-256 hex digest of the colon-joined parts, or null if any part is null."""
    return (
        "sha2(concat(" + ", ':', ".join(f"string({part})" for part in parts) + "), 256)"
    )


def surrogate_key(namespace: str, key: str, prefix: str = KEY_PREFIX) -> str:
    """Build a short, deterministic surrogate key. The hash is unsalted, so it does not anonymise the record."""
    return f"concat({literal(prefix)}, left({digest(namespace, key)}, {KEY_DIGITS}))"
