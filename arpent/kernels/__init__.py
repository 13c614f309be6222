"""NumPy kernels that run on one Arrow batch, for operations with no built-in Spark expression.

No kernel loops over points. A batch is stored as a few flat arrays (`shapes`), decoded from and encoded to WKB (`wkb`),
and each kernel is vectorized over all its rings. Points are complex numbers, so x and y share one array, subtract as
vectors and compare by x and then y. Operations across rows are left to Spark, in `arpent.operators`.
"""
