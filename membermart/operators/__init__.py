"""DataFrame operators shared by the jobs: projections, reductions, versions, joins."""
