"""Persona access rules for the support assistant."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from billwright.config import read_toml
from billwright.errors import ConfigurationError


@dataclass(frozen=True)
class Persona:
    """A role's allowed tools. If any groups are listed, a user must belong to at least one."""

    tools: Sequence[str]
    groups: Sequence[str] = ()


@dataclass(frozen=True)
class PersonaRules:
    """All personas, plus the default used when a user requests none or an unauthorised one."""

    default: str
    personas: Mapping[str, Persona]

    def __post_init__(self) -> None:
        fallback = self.personas.get(self.default)
        if fallback is None or fallback.groups:
            raise ConfigurationError(
                f"the default {self.default!r} must be a persona open to all"
            )


def load_personas(path: str | Path | None = None) -> PersonaRules:
    """The rules in a TOML file, by default the packaged ``personas.toml``."""
    settings = read_toml(path, "personas.toml")
    try:
        personas = {
            name: Persona(**rule) for name, rule in settings["personas"].items()
        }
        return PersonaRules(settings["default"], personas)
    except (KeyError, TypeError) as error:
        raise ConfigurationError(
            f"the persona rules are incomplete: {error}"
        ) from error
