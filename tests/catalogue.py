"""Registry of the library's built-in queries, which all take a session and a folder of extracts."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

_PACKAGES = (
    "operators",
    "sources",
    "plans",
    "features",
    "quality",
    "reports",
    "mining",
    "models",
)


def _public_functions(*module_names: str) -> dict[str, Callable]:
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _public_functions(*(f"orderlake.{package}.queries" for package in _PACKAGES))
STEPS = _public_functions("orderlake.steps.silver", "orderlake.steps.gold")
