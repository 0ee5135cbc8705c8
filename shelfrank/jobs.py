"""Registry of all jobs, keyed by their command-line name."""

from shelfrank.plans import (
    catalogue,
    click_models,
    clicks,
    content,
    key_value,
    learning,
    main_run,
    preferences,
    quality,
    saved_models,
    serving,
)
from shelfrank.streaming import clicks as live_clicks
from shelfrank.streaming import collaborative as live_collaborative
from shelfrank.streaming import serving as live_serving

_JOB_MODULES = (
    main_run,
    clicks,
    key_value,
    click_models,
    saved_models,
    preferences,
    catalogue,
    content,
    serving,
    quality,
    learning,
    live_clicks,
    live_collaborative,
    live_serving,
)

# Every public function defined in these modules is registered as a job.
JOBS = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if getattr(job, "__module__", None) == module.__name__ and not name.startswith("_")
}
