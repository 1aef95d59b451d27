"""Run tests marked ``side_by_side`` concurrently in a thread pool, one module at a time.

A Spark job on a few hundred rows is mostly idle, so several concurrent jobs take little longer
than one. When pytest reaches the first marked test in a module, all marked tests with the same
join strategy run as a batch, and each then reports its own result in order. Marked tests must not
modify the session config and, apart from their temporary directories, may use only shared fixtures.

Modules whose markers specify the same ``group`` are batched together. So are all tests with
broadcast joins disabled, because they are slow and each module has only a few.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

THREADS = 6

_cached_outcomes = {}


def run_marked_test(item):
    """Run the test's batch if needed, then re-raise its error or return True (None if unmarked)."""
    if not item.get_closest_marker("side_by_side"):
        return None
    if item not in _cached_outcomes:
        with ThreadPoolExecutor(THREADS) as pool:
            for candidate in item.session.items:
                if candidate.get_closest_marker("side_by_side") and _get_group_key(
                    candidate
                ) == _get_group_key(item):
                    arguments = _resolve_test_arguments(candidate, item._request)
                    _cached_outcomes[candidate] = pool.submit(
                        candidate.obj, **arguments
                    )
    _cached_outcomes.pop(item).result()
    return True


def _get_test_params(item):
    return item.callspec.params if hasattr(item, "callspec") else {}


def _get_group_key(item):
    strategy_params = [
        _get_test_params(item).get(name, "") for name in ("source", "either_strategy")
    ]
    broadcast_disabled = any(
        name.endswith("no_broadcast") for name in (*item.fixturenames, *strategy_params)
    )
    if broadcast_disabled and not any(
        hasattr(item.module, name) for name in item.fixturenames
    ):
        return "no_broadcast"
    return (
        item.get_closest_marker("side_by_side").kwargs.get("group", item.module),
        broadcast_disabled,
    )


def _resolve_test_arguments(item, request):
    tmp_dir = request.getfixturevalue("tmp_path_factory").mktemp("test")
    overrides = {
        "tmp_path": tmp_dir,
        "output": str(tmp_dir / "output"),
        **_get_test_params(item),
    }
    if "source" in overrides:
        overrides["source"] = request.getfixturevalue(
            overrides["source"].partition("-")[0]
        )
    param_names = inspect.signature(item.obj).parameters
    return {
        name: overrides[name] if name in overrides else request.getfixturevalue(name)
        for name in param_names
    }
