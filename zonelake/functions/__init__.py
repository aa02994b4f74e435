"""Column expressions shared by the jobs. All run inside the JVM except the
Unicode name key, which needs NFC normalisation and uses a vectorised helper."""
