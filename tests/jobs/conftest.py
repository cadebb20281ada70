from concurrent.futures import ThreadPoolExecutor

import pytest

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="session")
def _started():
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _started):
    """Provide a function that returns ``run_job(name)`` for a test parametrised by ``name``.

    Jobs on tiny tables spend most of their time waiting, so the first case submits all cases to run concurrently.
    """
    pool, futures = _started

    def get_result(run_job, name):
        for item in request.session.items:
            if (
                item.function is request.function
                and (item.function, item.callspec.params["name"]) not in futures
            ):
                futures[item.function, item.callspec.params["name"]] = pool.submit(
                    run_job, item.callspec.params["name"]
                )
        return futures[request.function, name].result()

    return get_result
