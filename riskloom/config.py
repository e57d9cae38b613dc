"""Load settings dataclasses, such as data quality and erasure policies, from TOML files."""

import dataclasses
import tomllib
from pathlib import Path
from typing import TypeVar, get_args, get_origin, get_type_hints

T = TypeVar("T")


def load_settings(settings_class: type[T], path: str) -> T:
    """Load a TOML file into ``settings_class``, using the defaults for omitted fields.

    Unknown keys raise an error, so that a misspelled rule is never silently skipped.
    """
    return _convert_value(
        settings_class, tomllib.loads(Path(path).read_text(encoding="utf-8"))
    )


def _convert_value(target_type: type, value: object) -> object:
    if dataclasses.is_dataclass(target_type):
        fields = get_type_hints(target_type)
        if unknown_keys := value.keys() - fields.keys():
            raise ValueError(
                f"{target_type.__name__} has no setting {', '.join(sorted(unknown_keys))}."
            )
        return target_type(
            **{name: _convert_value(fields[name], item) for name, item in value.items()}
        )
    if get_origin(target_type) is tuple:
        if not isinstance(value, list):
            raise ValueError(f"Expected a list, not {value!r}.")
        return tuple(_convert_value(get_args(target_type)[0], item) for item in value)
    if get_origin(target_type) is dict:
        return {
            name: _convert_value(get_args(target_type)[1], item)
            for name, item in value.items()
        }
    return value
