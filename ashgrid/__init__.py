"""ashgrid: Spark-native analytics for grouped, imbalanced, labelled sample tables.

The worked example is wildfire burn-severity mapping: ground points carry a
severity label (unburned < low < moderate < high), a fire (the group) and
dozens of spectral, terrain and climate covariates.  The package loads and
cleans those tables, profiles them, measures how well covariates separate
classes, splits and resamples them repeatably, trains and validates
classifiers (stratified k-fold and leave-one-group-out), ranks features and
scores points and raster tiles, returning every report as a DataFrame.

Layout:
  functions/  column expressions (labels, hashing, numeric hygiene, categories)
  sources/    table readers and result writers
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs built from the operators and learners
  streaming/  the batch scorer applied to streaming inputs
  jobs.py     one function per named job, taking (spark, tables_dir)
"""

__all__ = ["presets"]
