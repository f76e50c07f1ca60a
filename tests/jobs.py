"""Look up a job of ``dimstar.plans`` by its name."""

from __future__ import annotations

import importlib
import pkgutil

import dimstar.plans


def job(name: str):
    for mod in pkgutil.iter_modules(dimstar.plans.__path__):
        module = importlib.import_module(f"dimstar.plans.{mod.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
