"""One installation's settings, read from a TOML file. ``songwire.example.toml`` explains each."""

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields, is_dataclass
from pathlib import Path
from types import UnionType
from typing import Any, TypeVar, get_args, get_origin

from songwire.functions.links import DEFAULT_HOST
from songwire.operators.pages import MAX_PAGE_AGE_SECONDS
from songwire.settings import StreamSettings
from songwire.sources.web import Fetcher
from songwire.streaming.commits import DEFAULT_GROUP

Section = TypeVar("Section")


class ConfigError(ValueError):
    """Raised when a setting is unknown, missing or invalid."""


@dataclass(frozen=True)
class FeedConfig:
    """The producer's message source and filter terms."""

    landing: str | None = None
    terms: list[str] | None = None


@dataclass(frozen=True)
class TopicConfig:
    """The topic's location and the starting offsets for a job's first run."""

    path: str | None = None
    servers: str | None = None
    name: str = "posts"
    partitions: int = 0
    options: Mapping[str, str] = field(default_factory=dict)
    start: str = "latest"
    group: str = DEFAULT_GROUP

    def __post_init__(self):
        _validate_choice("topic.start", self.start, "earliest", "latest")
        if self.path and self.servers:
            raise ConfigError(
                "a topic has either topic.path or topic.servers, not both"
            )


@dataclass(frozen=True)
class OutputConfig:
    """The consumer's output paths, and whether both sinks share a single read of the topic."""

    archive: str | None = None
    archive_format: str = "avro"
    clean: str | None = None
    commits: str | None = None
    in_step: bool = False


@dataclass(frozen=True)
class PagesConfig:
    """The page source and freshness settings used for enrichment."""

    source: str = "fetches"
    refresh_seconds: float = 600
    max_age_seconds: float = MAX_PAGE_AGE_SECONDS

    def __post_init__(self):
        _validate_choice("pages.source", self.source, "fetches", "snapshot", "live")


@dataclass(frozen=True)
class Config:
    """Top-level configuration, with one attribute per TOML section."""

    data: str
    host: str
    stream: StreamSettings
    feed: FeedConfig
    topic: TopicConfig
    output: OutputConfig
    pages: PagesConfig
    fetcher: Fetcher


def load_config(path: Path | None = None, overrides: Iterable[str] = ()) -> Config:
    """Load the config file at ``path``, if given, and apply ``section.key=value`` overrides."""
    try:
        values = tomllib.loads(path.read_text(encoding="utf-8")) if path else {}
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read {path}: {error}") from error
    for override in overrides:
        _apply_override(override, values)
    _validate_section(values, Config, "")
    if "data" not in values:
        raise ConfigError("the setting 'data' must name the folder of the tables")

    def build_section(
        name: str, section_cls: type[Section], **defaults: Any
    ) -> Section:
        _validate_section(values.get(name, {}), section_cls, f"{name}.")
        return section_cls(**defaults | values.get(name, {}))

    data_dir = values["data"].rstrip("/")
    host = values.get("host", DEFAULT_HOST)
    return Config(
        data=data_dir,
        host=host,
        stream=build_section(
            "stream", StreamSettings, checkpoint=f"{data_dir}/checkpoints"
        ),
        feed=build_section("feed", FeedConfig),
        topic=build_section("topic", TopicConfig),
        output=build_section("output", OutputConfig),
        pages=build_section("pages", PagesConfig),
        fetcher=build_section("fetcher", Fetcher, host=host),
    )


def _apply_override(override: str, values: dict[str, Any]) -> None:
    """Apply an override in place, parsing its value as TOML or falling back to a plain string."""
    name, separator, raw_value = override.partition("=")
    if not separator:
        raise ConfigError(f"an override has the form key=value, not {override!r}")
    *sections, key = name.split(".", maxsplit=2)
    for section in sections:
        values = values.setdefault(section, {})
    try:
        values[key] = tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        values[key] = raw_value


def _validate_section(
    values: Mapping[str, Any], section_cls: type, prefix: str
) -> None:
    field_types = {setting.name: setting.type for setting in fields(section_cls)}
    for key, value in values.items():
        if key not in field_types:
            raise ConfigError(
                f"unknown setting {prefix}{key}; known are {', '.join(field_types)}"
            )
        expected_type = _toml_type(field_types[key])
        if not isinstance(value, expected_type) and (expected_type, type(value)) != (
            float,
            int,
        ):
            raise ConfigError(
                f"{prefix}{key} must be of type {expected_type.__name__}, not {value!r}"
            )


def _toml_type(annotation: Any) -> type:
    """Map an annotation to its parsed type. TOML has no null or generics; sections are dicts."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    return dict if is_dataclass(annotation) else get_origin(annotation) or annotation


def _validate_choice(name: str, value: str, *choices: str) -> None:
    if value not in choices:
        raise ConfigError(f"{name} must be one of {', '.join(choices)}, not {value!r}")
