from roadstar.cli import main

main()
