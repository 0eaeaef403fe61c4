import pytest

from sparkstat.plans import sequences as Q
from sparkstat.plans import statistics as S
from tests.support import assert_frames_match, duck

CASES = [
    (S.series_geometric_means, S.SERIES_GEOMETRIC_MEANS_SQL, ["series"]),
    (S.series_harmonic_means, S.SERIES_HARMONIC_MEANS_SQL, ["series"]),
    (S.record_geometric_means, S.RECORD_GEOMETRIC_MEANS_SQL, ["row_id"]),
    (S.record_harmonic_means, S.RECORD_HARMONIC_MEANS_SQL, ["row_id"]),
    (S.matrix_symmetry_scores, S.MATRIX_SYMMETRY_SQL, ["matrix_id"]),
    (S.sample_densities, S.SAMPLE_DENSITIES_SQL, ["series", "grid_idx"]),
    (Q.panel_strings, Q.PANEL_STRINGS_SQL, ["seq_id"]),
    (Q.panel_hamming_matrix, Q.PANEL_HAMMING_MATRIX_SQL, ["panel", "seq_id_a", "seq_id_b"]),
    (Q.panel_distinct_distances, Q.PANEL_DISTINCT_DISTANCES_SQL, ["panel", "distance"]),
    (Q.panel_distance_histogram, Q.PANEL_DISTANCE_HISTOGRAM_SQL, ["panel", "bin"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, keys, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(job(spark, data_dir), duck(data_dir, sql), keys, rel=1e-7, abs_=1e-12)
