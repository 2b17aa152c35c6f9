from feedhouse.cli import main

main()
