"""Machine state and load from a recording's file name.

A recording's name (the part after the last ``/``) starts with ``h`` (healthy) or ``b``
(broken tooth), then any four characters, then the integer load up to the first ``.``:
``h30hz50.csv`` is healthy at load 50. Other files (notes, calibration, upper case,
editor swap files) are not recordings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: First character of an accepted recording name: healthy and broken-tooth gearboxes.
RECORDING_STATES = ("h", "b")

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def file_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def is_recording(name: Column) -> Column:
    """True for names starting with lower-case ``h`` or ``b`` (case matters)."""
    return F.substring(name, 1, 1).isin(*RECORDING_STATES)


def recording_state(name: Column) -> Column:
    return F.when(is_recording(name), F.substring(name, 1, 1))


def load_text(name: Column) -> Column:
    """Text from the sixth character up to the first ``.``."""
    return F.substring_index(F.substring(name, 6, 1 << 20), ".", 1)


def recording_load(name: Column, strict: bool = True) -> Column:
    """Integer load of an accepted recording name, NULL for other names.

    With ``strict`` an accepted name whose load is not an integer fails the job, as a
    mislabelled recording would silently corrupt its series; otherwise it gives NULL.
    """
    text = load_text(name)
    bad = F.raise_error(F.concat(F.lit("recording name has no integer load: "), name)) if strict else F.lit(None)
    return F.when(
        is_recording(name),
        F.when(text.rlike(_INTEGER), F.trim(text).cast("int")).otherwise(bad.cast("int")),
    )
