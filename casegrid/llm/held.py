"""One large model for each Python worker, kept between its tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable

_held: dict[Hashable, object] = {}


def held(name: Hashable, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once while tasks ask for the same name.

    Another name frees it first. Spark reuses its Python workers, so models of
    earlier stages would otherwise add up in them.
    """
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]
