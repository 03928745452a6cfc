"""Readers for manually maintained YAML config: settings, pool lists and chain lists."""

import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tradegrain.errors import ConfigError
from tradegrain.schemas import CHAINS_SCHEMA, POOLS_SCHEMA
from tradegrain.settings import DustLimits, IngestSettings
from tradegrain.sources import files
from tradegrain.sources.tables import create_local_df

# Supported settings and their defaults. Each default also defines the setting's expected type.
_DEFAULTS = {
    "data_dir": "data",
    "checkpoint_dir": "",
    "chunk_size": 10,
    "lookback_blocks": 5000,
    "confirmations": 12,
    "window_blocks": IngestSettings.window_blocks,
    "dust_usdc_threshold": 1.0,
    "dust_token_threshold": 1e-6,
}

# PyYAML parses a number such as 1e-6 as a string unless it has both a decimal point and a signed exponent.
_SCIENTIFIC_NOTATION_PATTERN = re.compile(r"[-+]?\d+(\.\d*)?[eE][-+]?\d+")


@dataclass(frozen=True)
class RunSettings:
    """The parsed contents of a settings file."""

    ingest: IngestSettings
    limits: DustLimits
    data_dir: str
    checkpoint_dir: str


def read_run_settings(spark: SparkSession, location: str) -> RunSettings:
    """Read and validate settings, ignoring unknown keys. Relative paths resolve against the parent of the file's folder."""
    config = _read_mapping(spark, location)
    settings = {name: config.get(name, default) for name, default in _DEFAULTS.items()}
    for name, value in settings.items():
        expected_type = type(_DEFAULTS[name])
        if expected_type is float and _SCIENTIFIC_NOTATION_PATTERN.fullmatch(
            str(value)
        ):
            settings[name] = float(value)
        elif type(value) not in (
            (int, float) if expected_type is float else (expected_type,)
        ):
            raise ConfigError(
                f"{name} in {location} must be of type {expected_type.__name__}, got {value!r}"
            )
    data_dir = settings["data_dir"]
    checkpoint_dir = settings["checkpoint_dir"] or f"{settings['data_dir']}/checkpoints"
    return RunSettings(
        IngestSettings(
            *map(
                settings.get,
                ("chunk_size", "lookback_blocks", "confirmations", "window_blocks"),
            )
        ),
        DustLimits(
            stable=settings["dust_usdc_threshold"],
            token=settings["dust_token_threshold"],
        ),
        *(
            files.resolve_path(spark, f"{location}/../..", folder)
            for folder in (data_dir, checkpoint_dir)
        ),
    )


def read_pool_list(spark: SparkSession, location: str) -> DataFrame:
    """Read the entries under `pools:` as the pools table, mapping `name` to `pool_name`."""
    return _read_list(spark, location, "pools", "pool_name", POOLS_SCHEMA)


def read_chain_list(spark: SparkSession, location: str) -> DataFrame:
    """Read the entries under `chains:` as the chains table, mapping `name` to `chain`."""
    return _read_list(spark, location, "chains", "chain", CHAINS_SCHEMA)


def _read_list(
    spark: SparkSession, location: str, section: str, name_column: str, schema: str
) -> DataFrame:
    config = _read_mapping(spark, location)
    try:
        return create_local_df(
            spark,
            ({name_column: entry.get("name"), **entry} for entry in config[section]),
            schema,
        )
    except (AttributeError, KeyError, OverflowError, TypeError, ValueError) as error:
        raise ConfigError(
            f"{location} holds no valid list of {section}: {error}"
        ) from error


def _read_mapping(spark: SparkSession, location: str) -> dict[str, Any]:
    try:
        import yaml
    except ImportError as error:
        raise ConfigError("reading YAML needs the PyYAML package") from error

    try:
        config = yaml.safe_load(files.read_text(spark, location))
    except yaml.YAMLError as error:
        raise ConfigError(f"{location} is not valid YAML: {error}") from error
    if not isinstance(config, dict | None):
        raise ConfigError(f"{location} holds no names with values")
    return config or {}
