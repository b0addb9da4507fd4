from rulebatch.llm import tasks


def test_worker_model_is_cached_until_step_changes():
    models = []
    for step in "packing", "packing", "scoring":
        tasks._switch_to(step)
        models.append(tasks.worker_model(list, b"content"))
    assert models[0] is models[1] and models[1] is not models[2]
