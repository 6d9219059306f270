import pytest


def parametrize_datasets(job_name):
    """Parametrize a test over the job's results on the sample and edge-case datasets."""
    datasets = ("sample_dir", "odd_dir")
    cases = [
        pytest.param(dataset, marks=pytest.mark.job(job_name, dataset))
        for dataset in datasets
    ]
    return pytest.mark.parametrize("data_dir", cases, indirect=True)
