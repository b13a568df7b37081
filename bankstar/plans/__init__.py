"""Jobs: read a source folder and compose operators into results.

Every public function here takes ``(spark, source_dir)`` (plus optional
parameters) and returns a DataFrame.
"""
