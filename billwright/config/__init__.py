"""User-editable TOML configuration: list prices, persona rules and industry mappings."""

import tomllib
from importlib.resources import files
from pathlib import Path
from typing import Any

from billwright.errors import ConfigurationError

# Secrets never go in config files. This env var holds the signing key for identity envelopes.
SIGNING_KEY_VARIABLE = "BILLWRIGHT_SIGNING_KEY"


def read_toml(path: str | Path | None, default_resource: str) -> dict[str, Any]:
    """Parse the TOML file at ``path``, or the packaged ``default_resource`` if ``path`` is None."""
    source = files(__name__).joinpath(default_resource) if path is None else Path(path)
    try:
        return tomllib.loads(source.read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigurationError(f"cannot read {source}: {error}") from error
