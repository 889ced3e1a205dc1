from sensorframe.cli import main

main()
