"""Revenue-cycle analytics for medical billing data on Apache Spark."""
