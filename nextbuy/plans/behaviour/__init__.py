"""Purchase behaviour jobs: alternative labels, baselines and brand transitions."""
