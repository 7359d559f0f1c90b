"""End-to-end jobs: the sample build, the modelling methods and their presets."""
