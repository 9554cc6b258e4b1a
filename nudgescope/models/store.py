"""Model storage: load a stored scoring pipeline, or fit and store it once.

Models are Spark ML pipelines saved under a shared folder, so every executor
and every later run sees the same fitted model.
"""

from __future__ import annotations

from collections.abc import Callable

from nudgescope.models.classifiers import TextModel, load_model, save_model
from nudgescope.session import path_exists, write_marker


def get_or_train(spark, path: str, train: Callable[[], TextModel]) -> TextModel:
    """The model stored at ``path``; when none is stored, ``train()`` it and store it.

    A marker is written last, so a save that was cut short does not count.
    """
    marker = f"{path}/_COMPLETE"
    if path_exists(spark, marker):
        return load_model(path)
    model = train()
    save_model(model, path)
    write_marker(spark, marker)
    # Reload so that callers always score with the stored copy.
    return load_model(path)
