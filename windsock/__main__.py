from windsock.cli import main

main()
